"""Column expressions: calendar parts, exact decimals, wire types, messages."""
