"""Preparing text for language-model training: cleaning, deduplication,
encoding, formatting and search over tables of documents.

Each module holds one operation as a function from DataFrames to a DataFrame.
Nothing else in the library depends on this subpackage.
"""
