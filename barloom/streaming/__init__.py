"""Structured Streaming jobs that update warehouse tables from record versions, which may arrive out of order."""
