"""Data sources and sinks: input tables, stored tables and the shared scratch folder."""
