"""Writes that account for existing rows: insert-only merges, upserts and partition range overwrites."""
