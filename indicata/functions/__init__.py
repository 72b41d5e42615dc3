"""Column expressions: parsing prose numbers, development indices, text and time helpers."""
