"""Column expressions for parsing, formatting and encoding venue and journal values."""
