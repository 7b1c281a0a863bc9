"""The four standard reports, built from raw files or ingested tables, and ad hoc SQL queries."""
