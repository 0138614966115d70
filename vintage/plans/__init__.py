"""Composite dataflows: the bronze, silver and gold layers and their entry points."""
