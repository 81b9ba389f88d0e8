"""Structured Streaming jobs: event ingestion, live hourly funnel, live attribution."""
