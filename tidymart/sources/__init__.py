"""Readers for the raw sources and the warehouse sink."""
