"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame that
keeps the input's other columns where it returns documents, plus a thin query
that applies it to a whole table of a data folder.
"""
