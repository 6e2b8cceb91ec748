"""Structured Streaming jobs: continuous star schema loading, running totals and alerts."""
