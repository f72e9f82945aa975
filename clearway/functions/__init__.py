"""Column expressions for row-level domain rules, using Spark's built-in functions."""
