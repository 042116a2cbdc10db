"""Column expressions: geometry helpers and derived text columns."""
