"""Column expressions shared by the operators (dates, keys, normalisation)."""
