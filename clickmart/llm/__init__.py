"""Operators that prepare a text corpus for training language models.

Every operator takes a ``documents`` DataFrame (``doc_id``, ``text``, ``lang``,
``source``, ``n_chars``) and returns a DataFrame; ``queries`` applies each of
them to the tables of a folder.
"""
