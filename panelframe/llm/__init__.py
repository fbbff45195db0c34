"""Operators that prepare text for training language models.

Each module holds one operator on a table of texts; ``queries`` applies them to
the stored tables.  No other part of the library imports this package.
"""
