"""Operators that turn a text corpus into training data. No other part of the library depends on them.

Their input is a *documents* DataFrame with an integer `doc_id` column and a string `text` column.
"""
