"""Corpus preprocessing for language model training: filtering, deduplication, tokenization and archiving.

Nothing else in the library depends on this package. Documents are rows with ``doc_id`` and ``text`` columns.
"""
