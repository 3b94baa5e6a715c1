"""Operators that prepare text, vectors and crawl records for training language models.

Every operator takes and returns DataFrames.  Inputs may carry any further
columns, under any names: operators keep the input row in one struct while
they work, so their own column names never clash with the caller's.
"""
