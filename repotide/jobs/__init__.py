"""File-based batch jobs for ingestion, publishing and maintenance."""
