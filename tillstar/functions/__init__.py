"""Column expressions for exact monetary arithmetic, sale amounts and deterministic randomness."""
