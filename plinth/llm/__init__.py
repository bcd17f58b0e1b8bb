"""Operators that prepare documents for language-model training.

Each module holds one operator on DataFrames; ``jobs`` applies them to whole
tables.  Nothing else in the library imports this package.
"""
