"""Readers of player documents, raw exports and the small probe and centre tables."""
