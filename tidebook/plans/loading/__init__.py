"""Raw file ingestion, incremental table updates and exports."""
