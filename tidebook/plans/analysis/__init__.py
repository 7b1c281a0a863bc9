"""Analyses of the loaded ledger by user, by city and over time."""
