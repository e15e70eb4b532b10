"""Column expressions shared by every query: tokens, windows, JSON, lines."""
