"""Column expressions for type casting, text parsing, maps and scoring notation."""
