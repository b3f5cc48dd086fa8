"""Structured Streaming jobs for screening requests and test outcomes."""
