"""Text corpus preparation for language model training: scoring, filtering, deduplication and packing.

Operators take a DataFrame with an integer `doc_id` and a string `text`; `jobs` applies them to a data directory.
Nothing else in the library depends on this package.
"""
