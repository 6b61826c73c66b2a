"""Structured Streaming jobs for the daily store refresh and incrementally maintained views."""
