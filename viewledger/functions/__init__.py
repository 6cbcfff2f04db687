"""Column expressions for strict parsing, date arithmetic, text processing and sort keys."""
