"""Column expressions: strict JSON parsing, conversions, UTC time and text conventions."""
