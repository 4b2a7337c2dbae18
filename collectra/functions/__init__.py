"""Column expressions for the business rules (amounts, credits, rates, caps)."""
