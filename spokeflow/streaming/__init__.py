"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a directory for its tables and checkpoint.
Rides can arrive months late and must still be counted, so no job drops late data with a watermark.
"""
