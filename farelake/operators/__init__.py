"""Domain-independent DataFrame operators.

Designed for skewed data, where one key or group of duplicate rows may be much of the input.
"""
