"""Column expressions: parsing raw text, normalising names, business rules."""
