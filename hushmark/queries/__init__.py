"""Predefined queries. Each takes a SparkSession and a folder of Parquet tables, and returns a DataFrame.

Each query is self-contained: it trains any models it needs and writes job output to the shared scratch folder.
Each module has a companion ``<module>_sql.py`` with equivalent DuckDB SQL, which the tests use as a reference.
"""
