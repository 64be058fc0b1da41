"""Column expressions for date and time arithmetic, exact rounding and raw text parsing."""
