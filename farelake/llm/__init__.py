"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Unless documented otherwise, operators treat
null text as an empty string, preserve duplicate rows, and return an empty result for empty input.
Operators that add columns overwrite existing columns of the same name and pass all other columns
through.
"""
