"""Operators that turn a raw text corpus into training data for language models.

Operators read ``doc_id`` (an integer) and ``text``, and treat null text as an empty string.
Reporting operators return only their own columns, while filtering and rewriting operators return
exactly the input columns, so extra input columns never cause name collisions.
"""
