"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function from DataFrames to a DataFrame
and the jobs that apply it to the tables of a folder. Nothing else in the
library depends on this subpackage.
"""
