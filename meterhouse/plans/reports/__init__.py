"""Measures for the dashboard and operational reports."""
