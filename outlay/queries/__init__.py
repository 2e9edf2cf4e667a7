"""Predefined queries that run the library against a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame with monetary values as doubles. Queries
that write tables use an isolated scratch lake. Where a result can be expressed in SQL, the query is
paired with a DuckDB reference query over the same tables, and tests assert that their results match.
"""
