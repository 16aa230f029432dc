"""Column expressions. All are native Spark expressions and independent of the time zone."""
