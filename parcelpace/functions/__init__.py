"""Column expressions for local time, text, JSON parsing and deterministic random numbers."""
