"""Column expressions for CSV fields, text, dates, coordinates and measures."""
