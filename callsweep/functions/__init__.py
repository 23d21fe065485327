"""Column expressions for timestamps, user-supplied arguments and file paths."""
