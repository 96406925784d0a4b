"""Structured Streaming versions of the sales and customer loads."""
