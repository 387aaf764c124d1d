"""Structured Streaming jobs over the incident, request and score feeds."""
