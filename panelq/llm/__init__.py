"""Operators that prepare text, web pages and vectors for training language models.

Each module holds one operator on DataFrames; `queries` binds the operators to the tables of a folder.
Nothing outside this package imports it.
"""
