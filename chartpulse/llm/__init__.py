"""Jobs that turn raw text into training data: scoring, deduplication, packing, search and sharding.

Each module holds one operator over DataFrames.  ``queries`` applies them to
the landed tables of a folder.  Nothing else in the library imports this
subpackage.
"""
