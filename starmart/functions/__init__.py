"""Column expressions for text, timestamps and money, using only built-in Spark functions."""
