"""Data sources and sinks: CSV files, stored tables, SQL databases and the data generator."""
