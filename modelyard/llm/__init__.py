"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own docstring; ``jobs`` applies them to stored
tables. Nothing outside this subpackage imports it.
"""
