"""Structured Streaming jobs and the tables that they maintain."""
