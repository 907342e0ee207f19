"""Operators that turn a text corpus into training data for language models.

Operators read only ``doc_id`` and ``text``, so additional columns may have any name. Filtering and redaction operators
pass the other columns through unchanged. Nothing else in the library depends on this package.
"""
