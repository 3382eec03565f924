"""Statistical sales models, fitted with Spark on aggregated data."""
