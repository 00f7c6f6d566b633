"""Operators that turn raw text into training data for language models.

Each takes DataFrames and returns a DataFrame. Operators that add columns overwrite any existing
column with the same name and preserve the rest. Nothing else in the library imports this package.
"""
