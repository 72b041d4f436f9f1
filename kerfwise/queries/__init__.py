"""Predefined queries over a folder of input tables. Each query is a function that takes ``(spark, tables)``.

Queries are self-contained: any that write output use a new folder under ``spark.checkpoint.dir`` and run all their
upstream jobs. Where a result can be expressed in plain SQL, the matching ``_sql`` module provides a DuckDB reference
query, and the tests compare the two.
"""
