"""DataFrame -> DataFrame operators: ingestion, windows, running aggregates and domain logic."""
