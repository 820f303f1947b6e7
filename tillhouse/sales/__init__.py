"""Sales analytics over the transactions and products tables."""
