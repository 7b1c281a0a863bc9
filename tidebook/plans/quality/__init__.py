"""Data quality checks and cleaning for the ingested ledger."""
