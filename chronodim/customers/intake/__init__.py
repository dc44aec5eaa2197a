"""Customer data ingestion: reading, parsing, staging and validating sources."""
