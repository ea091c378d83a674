"""Curated table models derived from upstream tables, and the build that materialises and tests them."""
