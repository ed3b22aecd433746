"""Column expressions for text cleaning, parsing and error metrics."""
