"""Spark ML models trained on features built by joining stored activity data."""
