"""Readers of the incident tables and raw upstream formats."""
