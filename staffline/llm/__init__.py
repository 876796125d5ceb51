"""Preparation of language-model training data: cleaning, near-duplicate and
benchmark removal, privacy, sharding, tokenising and chat formatting.

Every operator takes DataFrames and column names and reads only the columns it
is told to, so further columns of an input never clash with its own.
"""
