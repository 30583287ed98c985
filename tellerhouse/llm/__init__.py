"""Operators that prepare text, chat and embedding corpora for training language models.

Nothing else in the library depends on this package.
"""
