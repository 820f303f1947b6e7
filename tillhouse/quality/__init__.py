"""Data quality checks. Each returns its findings as a DataFrame without modifying any data."""
