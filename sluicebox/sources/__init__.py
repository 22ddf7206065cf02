"""Data sources: stored tables, message topics and replays of recorded batches."""
