"""Structured Streaming jobs that keep the daily job's outputs up to date between runs."""
