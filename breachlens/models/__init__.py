"""MLlib models: the resolution-time forest and the risk-profile clustering."""
