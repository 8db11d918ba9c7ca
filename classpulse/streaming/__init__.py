"""Continuous versions of the daily jobs, built on Structured Streaming."""
