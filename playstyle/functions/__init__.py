"""Column expressions: per-game measures, vector arithmetic and text rendering."""
