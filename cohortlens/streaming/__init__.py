"""Structured Streaming jobs over the billing feed and the invoice log."""
