"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and returns DataFrames. ``queries`` applies them to stored tables.
"""
