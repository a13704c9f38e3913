"""Queries that apply the library to a construction company's tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Batch jobs also accept a
``warehouse`` and default to a temporary one. Where a query can be expressed in SQL, a constant named
after it holds the equivalent DuckDB SQL, and the tests verify that both return the same result.
"""
