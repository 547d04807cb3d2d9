"""Column expressions: calendar fields, text parsing and numerically safe statistics."""
