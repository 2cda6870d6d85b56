"""Operators that prepare text corpora for training language models.

Each module holds one operator and works on any table with the columns its
docstring names; ``queries`` applies them to the standard tables.
"""
