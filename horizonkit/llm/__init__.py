"""Operators for preparing large text corpora: filtering, deduplication,
mixing, formatting, encoding and vector search.

Nothing else in the library imports this subpackage.  Each module holds one
operator with its own general interface; ``queries`` applies them to the tables
of one folder.
"""
