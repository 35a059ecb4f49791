"""Column expressions for numbers, timestamps, paths, JSON maps, CSV text, formulas and seeded random values."""
