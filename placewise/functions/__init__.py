"""Column expressions for missing values, safe arithmetic and aggregates."""
