"""Operators that prepare text corpora for training language models.

Each module holds one operator, written for DataFrames of any size. Nothing outside this
subpackage imports it.
"""
