"""Structured Streaming jobs.

The transforms here accept a batch or a streaming DataFrame wherever Spark
allows both, so each stream has a batch twin that states its final result.
"""
