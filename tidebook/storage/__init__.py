"""Shared storage utilities: scratch directories and versioned tables with atomic batch commits."""
