"""Helpers that build `Column` or SQL string expressions from column names, using only Spark built-in functions."""
