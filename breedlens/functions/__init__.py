"""Column expressions, all composed of built-in functions."""
