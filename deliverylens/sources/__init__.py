"""Readers and writers: the stored delivery tables and the captured API responses."""
