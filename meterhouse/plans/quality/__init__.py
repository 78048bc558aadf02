"""Data quality tests, rejected-record audits and feed monitoring."""
