"""Column expressions for text, dates, ISBNs, JSON, column constraints and dump fields."""
