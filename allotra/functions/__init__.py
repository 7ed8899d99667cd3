"""Column expressions for parsing manually entered text, UTC conversion and exact arithmetic."""
