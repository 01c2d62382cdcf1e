"""Preparing text corpora for language-model training: deduplication, filtering, extraction, mixing, packing.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies them to the tables of a
folder.  Nothing outside this subpackage depends on it.
"""
