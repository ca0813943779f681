"""Corpus preparation for language models: deduplication, scoring, encoding, filtering and mixing.

Every operator takes a DataFrame and returns one keyed by the row's id; each
module ends with the query that applies it to a stored table.
"""
