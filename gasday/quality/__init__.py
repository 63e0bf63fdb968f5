"""Data quality checks on the feeds and their history: completeness, revisions and consistency.

A `history` parameter is the union of both feeds' raw rows, with a `feed` column naming the source.
"""
