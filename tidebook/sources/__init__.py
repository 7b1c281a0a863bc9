"""Schema definitions, and readers and writers for tables, text files and CSV files."""
