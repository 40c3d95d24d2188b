"""Training-data preparation on Spark: deduplication, filtering, tokenising and search.

Every operator takes and returns DataFrames. Text columns may hold nulls, empty
strings and very long texts; each operator's docstring states what they give.
"""
