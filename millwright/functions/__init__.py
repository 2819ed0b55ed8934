"""Column expressions: parsers for raw strings, date and time helpers, and shared metrics."""
