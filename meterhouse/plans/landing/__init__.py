"""Ingestion of monthly files, semi-structured records and zone seed data."""
