"""Runnable jobs over a data folder, and the catalogue of derived tables they share."""
