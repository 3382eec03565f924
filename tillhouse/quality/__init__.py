"""Data quality checks on source data and load results. These checks never modify a load target."""
