"""Structured Streaming jobs: continuous collection, interval reports and activity sampling."""
