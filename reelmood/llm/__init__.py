"""Corpus preparation for language-model training: cleaning, deduplication, mixing and packing.

Operators take a DataFrame with an integer `doc_id` and a string `text`. Most scan it more than
once, so it must be deterministic, like a table read. Operators that return their input columns
pass any extra columns through unchanged, unless a result column of the same name replaces one.
"""
