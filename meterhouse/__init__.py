"""A taxi trip warehouse on Spark: landing, cleansing, data quality checks, reports and forecasts."""

__version__ = "0.1.0"
