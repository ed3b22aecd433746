"""Structured Streaming jobs for CSV deliveries and the feed of event reports."""
