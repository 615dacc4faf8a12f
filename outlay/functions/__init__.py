"""Column expressions for locale-formatted text, numbers and dates."""
