"""Corpus preprocessing for language model training: filtering, deduplication, search, tokenization and packing.

Each module implements one operator as DataFrame transformations. ``jobs`` applies them to the
tables in a data directory. The rest of the library does not depend on this package.

All operators process texts of any length without truncation and return no rows for empty input. Extra input columns
are allowed: operators that return their input preserve them, overwriting only those that share a name with an output
column, and other operators ignore them. Each operator documents how it handles nulls, ties and duplicate rows.
"""
