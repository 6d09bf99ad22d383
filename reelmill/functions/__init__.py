"""Column expressions using only Spark built-ins. Nulls propagate unless documented otherwise."""
