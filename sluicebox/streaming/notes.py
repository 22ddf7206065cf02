"""Small metadata values persisted between micro-batches."""

import json
from typing import Any

from pyspark.sql import SparkSession

from sluicebox.sources.files import Location
from sluicebox.streaming.runner import Run


class CheckpointMetadataStore:
    """Stores metadata in two alternating checkpoint files, so a retry can still read the previous batch's value."""

    def __init__(self, spark: SparkSession, run: Run, namespace: str):
        self._folder = Location(spark, f"{run.checkpoint}/{namespace}")

    def before(self, batch_number: int) -> Any:
        """Return the value written by the previous batch, or None for the first batch."""
        return (
            json.loads((self._folder / str((batch_number - 1) % 2)).read_note())
            if batch_number
            else None
        )

    def write(self, batch_number: int, value: Any) -> None:
        (self._folder / str(batch_number % 2)).write_note(json.dumps(value))
