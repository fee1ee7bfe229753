"""Column expressions for per-cell cleaning rules and string scorers."""
