"""Text preprocessing for language models: cleaning, deduplication, mixing and tokenization.

Each module provides one operator that accepts arbitrary DataFrames, and a query that applies it to
the tables in a data folder. Nothing else in the library depends on this package.

Document operators require an integer ``doc_id`` column and a ``text`` column. Those that return the
documents pass all other columns through, unless an output column of the same name overwrites one.
"""
