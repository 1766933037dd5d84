"""Preparation of text corpora for language-model training: filtering, deduplication,
secret scanning, token counting, packing and sharding, as operators on Spark DataFrames.

Operators read the columns they name, ignore any others, and identify a document by its
``doc_id``. A null text counts as an empty one.
"""
