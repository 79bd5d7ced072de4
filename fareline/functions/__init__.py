"""Column-level expressions, all built from Spark's own functions."""
