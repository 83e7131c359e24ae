"""Data sources: published tables, their cleaning and type casting, and the analytical store."""
