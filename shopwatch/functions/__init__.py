"""Column expressions for time, text and hashing, using only built-in Spark functions."""
