"""Text corpus preparation for LLM training: extraction, filtering, deduplication, packing and sharding.

Operators take a DataFrame and the names of its id and text columns, and pass all other columns through
unchanged. Nothing else in the library depends on this package. See the README in this directory.
"""
