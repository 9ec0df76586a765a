"""Column expressions for text, numbers, dates, CSV and display formatting, using only Spark built-in functions."""
