"""Column expressions: labels, days and months, printed numbers, content keys, JSON fields."""
