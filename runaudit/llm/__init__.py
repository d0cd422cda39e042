"""Operators that prepare web text for language-model training.

Each module holds one operator with its own interface (DataFrame in, DataFrame
out); ``queries`` applies them to the tables of a folder.
"""
