"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Both may contain duplicates or nulls, and other
columns may have any name. Nothing else in the library depends on this package.
"""
