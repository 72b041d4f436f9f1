"""Preparing text corpora for language-model training: filtering, deduplication, scoring, mixing and packing.

Operators take DataFrames and read only the columns they specify, usually an integer ``doc_id`` and ``text``.
All other columns, regardless of name, are ignored by reports and passed through unchanged by filters.
"""
