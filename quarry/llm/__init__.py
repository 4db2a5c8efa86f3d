"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function of DataFrames with its parameters, and below it
the report that applies it to the tables of a data folder.
"""
