"""Reusable operators over effective-dated histories and plain tables."""
