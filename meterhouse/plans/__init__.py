"""Batch pipelines, with one package per domain.

In each package, `jobs` contains the entry points, which take a SparkSession and a data directory. The other
modules implement the DataFrame transformations, and `sql` defines the expected results in DuckDB SQL.
"""
