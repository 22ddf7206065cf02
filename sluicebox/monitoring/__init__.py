"""Data quality reports on records lost, duplicated, delayed or changed in the pipeline."""
