"""Column expressions. Like Spark built-ins, they accept columns or names and trigger no jobs."""
