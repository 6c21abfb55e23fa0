"""Reusable DataFrame operators: latest-per-key, surrogate keys, checks, change capture."""
