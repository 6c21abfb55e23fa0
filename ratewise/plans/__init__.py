"""Jobs of the rate warehouse, each a composition of DataFrame steps."""
