"""Structured Streaming jobs: live stock, low-stock alerts, order ingest, hourly sales."""
