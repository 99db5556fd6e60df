"""Structured Streaming versions of the sales, identity and user jobs."""
