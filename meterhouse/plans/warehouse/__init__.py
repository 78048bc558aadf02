"""The star schema: cleansed trip fact tables, dimensions and summary tables."""
