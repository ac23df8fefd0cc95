"""Operators that prepare a text corpus for training language models.

They take ``docs``, a DataFrame with an integer ``doc_id`` and a ``text`` column; other columns may have any name.
Nothing else in the library depends on this package.
"""
