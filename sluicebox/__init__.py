"""Spark jobs that refine a stream of raw user events into bronze, silver and gold tables."""

__version__ = "0.1.0"
