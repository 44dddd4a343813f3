"""Streaming ingestion of badge exports and the continuously updated allowance summary."""
