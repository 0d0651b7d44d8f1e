"""Operators that prepare large text corpora for training language models.

Each module holds one operator over plain DataFrames; ``jobs`` applies them to
a folder of tables.  Nothing else in the library depends on this subpackage.
"""
