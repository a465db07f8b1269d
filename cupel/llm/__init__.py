"""Operators that prepare a text corpus for training language models.

Each operator reads only the specified columns. Operators that add columns to their input overwrite existing columns
of the same name; operators that return a new table omit the other input columns.
"""
