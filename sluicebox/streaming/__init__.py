"""Structured Streaming jobs. Each takes a stream, its tables and a `Run`, and returns the started query."""
