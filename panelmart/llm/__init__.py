"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions over DataFrames and, below it, the
job that applies the operator to the landed tables. Nothing outside this
subpackage imports it.
"""
