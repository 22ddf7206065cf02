"""Helpers for processing Spark's Arrow batches with NumPy in bounded memory."""

import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from sluicebox.llm.arrays import iter_chunk_slices, find_run_offsets

Batches = Iterable[pa.RecordBatch]
Value = TypeVar("Value")

SLICE_BYTES = 1 << 19
_CHUNK_CELLS = 8192


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and offsets of a string or binary array. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each sequence in `data`."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_text_slices(
    batches: Batches, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about `slice_bytes` bytes in the `text` column. Individual texts are never split."""
    for batch in batches:
        for row_slice in iter_chunk_slices(
            to_byte_buffer(batch["text"])[1], slice_bytes
        ):
            yield batch[row_slice]


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that applies `func` to small slices of a text column."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[row_slice])
                for row_slice in iter_chunk_slices(
                    to_byte_buffer(texts)[1], SLICE_BYTES
                )
            ]
        )

    return arrow_udf(apply, return_type)


def broadcast_compressed(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Compress and broadcast a model of bounded size. Each Python worker loads it once and caches it across tasks."""
    broadcast = spark.sparkContext.broadcast(
        {"packed": zlib.compress(cloudpickle.dumps(value), 1)}
    )

    def get_value() -> Value:
        cache = broadcast.value
        if "packed" in cache:
            cache["value"] = cloudpickle.loads(zlib.decompress(cache.pop("packed")))
        return cache["value"]

    return get_value


def map_whole_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Batches],
    schema: str,
) -> DataFrame:
    """Apply `func` to batches of complete groups and their offsets. The caller must bound the group size.

    Unlike `applyInArrow`, this has no per-group overhead, which matters when most groups have only a few rows.
    """

    def find_group_offsets(batch: pa.RecordBatch) -> np.ndarray:
        return find_run_offsets(*(batch[key].to_numpy() for key in keys))

    def process_partition(batches: Batches) -> Batches:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            offsets = find_group_offsets(batch)[:-1]
            pending = [batch[offsets[-1] :]]
            if len(offsets) > 1:
                yield from func(batch[: offsets[-1]], offsets)
        for batch in pending:
            yield from func(batch, find_group_offsets(batch))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def sum_over_tasks(
    df: DataFrame,
    compute_partial: Callable[[Batches], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum one fixed-shape array per task, element-wise. The reduction runs on the executors in chunks."""

    def serialize_chunks(chunks: dict[int, np.ndarray]) -> Batches:
        if chunks:
            yield pa.record_batch(
                {
                    "start": list(chunks),
                    "cells": [chunk.tobytes() for chunk in chunks.values()],
                }
            )

    def compute_chunks(batches: Batches) -> Batches:
        values = compute_partial(batches).astype(np.float64).ravel()
        chunks = {
            start: values[start : start + _CHUNK_CELLS]
            for start in range(0, len(values), _CHUNK_CELLS)
        }
        return serialize_chunks(
            {start: chunk for start, chunk in chunks.items() if chunk.any()}
        )

    def sum_chunks(batches: Batches) -> Batches:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, chunk in zip(batch["start"].to_pylist(), batch["cells"]):
                sums[start] = sums.get(start, 0) + np.frombuffer(chunk.as_py())
        return serialize_chunks(sums)

    schema = "start long, cells binary"
    total = np.zeros(shape).ravel()
    for start, chunk_bytes in (
        df.mapInArrow(compute_chunks, schema)
        .repartition("start")
        .mapInArrow(sum_chunks, schema)
        .collect()
    ):
        total[start : start + _CHUNK_CELLS] = np.frombuffer(chunk_bytes)
    return total.reshape(shape)
