"""Preparing text corpora for training language models.

Each module holds one operator over a table of documents, pages or
conversations: extraction, classification, duplicate removal, decontamination,
token counts, packing and token files. Nothing outside this package uses it.
"""
