"""Multi-step jobs composed from operators: the resumable build and the report export."""
