"""Feature encoding and models: daily linear and weekday models, record-level models, and clustering."""
