"""Operators for preparing text corpora that train language models.

Every operator takes a DataFrame and the names of its columns, reads only
those, and returns a new DataFrame with columns of its own, so other columns
of the input can have any name. ``queries`` applies the operators to the
corpus tables with production settings.
"""
