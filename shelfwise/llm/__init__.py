"""Training-data operations: deduplication, quality, mixing, tokenisation and archives.

Each module holds one operation with its own general interface; ``jobs`` applies
them to whole tables.  Nothing outside this package imports it.
"""
