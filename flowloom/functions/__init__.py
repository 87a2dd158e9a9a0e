"""Column expressions for labels, numeric cleaning, CSV parsing and multi-column operations."""
