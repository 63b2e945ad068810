"""Data quality checks run on the input tables before reporting."""
