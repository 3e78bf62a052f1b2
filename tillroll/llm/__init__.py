"""Operators that turn a raw corpus into training data for language models.

Each operator has its own module and works on DataFrames; `queries` applies them to a data folder. Nothing else in
the library depends on this package.
"""
