"""Column expressions: parsing, money and deterministic random draws."""
