"""Exact substring deduplication: remove all long repeated byte strings from a corpus using a sparse suffix array.

A *window* is `min_bytes` consecutive bytes of a document. Its *anchor* is the position of its minimizer, the
32-byte *seed* with the smallest hash. This depends only on the window's content, so equal windows have equal seeds
at equal offsets, and only the suffixes that start at anchors need sorting: about one in 85 for 200-byte windows.

1. Find *runs* of consecutive windows that share an anchor. A run whose seed occurs only once has no duplicates.
2. Extract the remaining candidate runs from their texts as *segments*, and deduplicate them by aggregation.
3. Bucket the segments by seed. Oversized buckets are split until each fits in a task.
4. Sort each bucket's suffixes, forwards and backwards from the anchor, by deep-shallow sorting. A window is a
   duplicate if another segment matches it far enough in both directions.

Hashes are only used to group segments. Duplicates are confirmed by comparing bytes, so the result is exact.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    greatest,
    inline,
    least,
    length,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from sluicebox.llm.arrays import lengths_to_offsets, find_run_offsets, mix64
from sluicebox.llm.batches import Batches, map_whole_groups, to_byte_buffer
from sluicebox.llm.columns import (
    ROW_KEY,
    row_key,
    text_or_empty,
    unpack_with_text,
    pack_row,
)
from sluicebox.llm.scratch import Materializer, keep, scratch_tables
from sluicebox.llm.suffix_sort import suffix_array

MIN_BYTES = 200
MAX_BUCKET_SEGMENTS = 4096

_RUNS_SCHEMA = (
    "id long, version long, start int, windows int, anchor int, copies int, seed long"
)
_SEGMENTS_SCHEMA = "id long, version long, start int, anchor int, copies int, bucket long, bytes binary"
_UNIQUE_WINDOWS_SCHEMA = "id long, version long, start int, windows int"
_SEED_BYTES = 32
_BLOCK_WINDOWS = 1 << 16
_POSITION_BITS = 20
_BATCH_ROWS = 10_000
# Band widths, in window offsets, applied in order when splitting oversized buckets.
_BAND_WIDTHS = (8, 1)


def find_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_segments: int = MAX_BUCKET_SEGMENTS,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the removed `spans` (start, stop) and the `kept` bytes for each input row.

    A byte of the UTF-8 text is removed if it is covered by a substring of `min_bytes` that also occurs at another
    position, in the same document or another. All occurrences are removed. Spans are maximal, and `kept` may
    contain partial UTF-8 characters.

    Null text is treated as empty, and text shorter than `min_bytes` is unchanged. Every row is a separate document
    regardless of its id, so duplicate rows count as repeats. Other columns are ignored; empty input returns no rows.
    """
    trimmed = _trim_repeats(
        docs.select("doc_id", "text"),
        min_bytes,
        bucket_segments,
        whole_characters=False,
    )
    n_bytes = coalesce(octet_length("row.text"), lit(0)).cast("long")
    return trimmed.select(
        "row.doc_id", n_bytes.alias("n_bytes"), "trimmed.spans", "trimmed.kept"
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_segments: int = MAX_BUCKET_SEGMENTS,
) -> DataFrame:
    """Remove the spans found by `find_repeats` and any characters they split, preserving all columns.

    Documents left empty or whitespace-only by the removal are dropped. Documents without repeats are unchanged.
    """
    trimmed = _trim_repeats(docs, min_bytes, bucket_segments, whole_characters=True)
    is_unchanged = F.size("trimmed.spans") == 0
    trimmed_text = col("trimmed.kept").cast("string")
    remaining = trimmed.filter(is_unchanged | trimmed_text.rlike(r"\S"))
    return unpack_with_text(
        remaining, when(is_unchanged, col("row.text")).otherwise(trimmed_text)
    )


def _trim_repeats(
    docs: DataFrame, min_bytes: int, bucket_segments: int, whole_characters: bool
) -> DataFrame:
    if not 8 <= min_bytes <= 4096:
        raise ValueError("min_bytes must be between 8 and 4096")
    text = text_or_empty().cast("binary").alias("text")
    boundaries = _find_repeat_boundaries(
        docs.select(*row_key(), text), min_bytes, bucket_segments
    )

    def trim(texts: pa.Array, boundaries: pa.Array) -> pa.Array:
        spans = [
            (
                _boundaries_to_spans(doc_bounds.values.to_numpy(), min_bytes)
                if doc_bounds.is_valid
                else []
            )
            for doc_bounds in boundaries
        ]
        trimmed_texts = [
            _remove_spans(text.as_py() or b"", doc_spans, whole_characters)
            for text, doc_spans in zip(texts, spans)
        ]
        span_type = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))
        return pa.StructArray.from_arrays(
            [pa.array(spans, span_type), pa.array(trimmed_texts, pa.binary())],
            ["spans", "kept"],
        )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    trim_udf = arrow_udf(
        trim, "spans array<struct<start int, stop int>>, kept binary"
    ).asNondeterministic()
    joined = docs.select(pack_row(), *row_key()).join(boundaries, ROW_KEY, "left")
    return joined.select(
        "row", trim_udf(col("row.text").cast("binary"), "edges").alias("trimmed")
    )


def _find_repeat_boundaries(
    texts: DataFrame, min_bytes: int, bucket_segments: int
) -> DataFrame:
    """Return the sorted offsets at which each document's windows switch between unique and repeated."""
    with scratch_tables(texts.sparkSession) as materialize:
        runs = materialize(
            texts.mapInArrow(partial(_find_runs, min_bytes), _RUNS_SCHEMA)
        )
        # Spark splits a skewed join only if neither side is aggregated in the same stage.
        duplicate_seeds = materialize(
            runs.groupBy("seed")
            .agg(F.sum("copies").alias("n"))
            .filter("n > 1")
            .select("seed")
        )
        candidates = materialize(
            runs.join(duplicate_seeds, "seed", "left_semi")
            .groupBy(ROW_KEY)
            .agg(
                collect_set(
                    struct("start", "windows", "anchor", "copies", "seed")
                ).alias("runs")
            )
        )
        segments = texts.join(candidates, ROW_KEY).mapInArrow(
            partial(_extract_segments, min_bytes), _SEGMENTS_SCHEMA
        )
        buckets = _build_bounded_buckets(
            segments, min_bytes, bucket_segments, materialize
        )
        # Candidate windows count as repeated unless proven unique, so merged duplicates need no output rows.
        unique_windows = map_whole_groups(
            buckets,
            ["bucket"],
            partial(_find_unique_windows, min_bytes),
            _UNIQUE_WINDOWS_SCHEMA,
        )
        candidate_runs = candidates.select(*ROW_KEY, inline("runs"))
        ranges = unique_windows.union(
            candidate_runs.select(*ROW_KEY, "start", col("windows") * col("copies"))
        )
        endpoints = array("start", col("start") + col("windows"))
        return keep(
            ranges.groupBy(ROW_KEY).agg(
                sort_array(flatten(collect_list(endpoints))).alias("edges")
            )
        )


def _build_bounded_buckets(
    segments: DataFrame, min_bytes: int, bucket_segments: int, materialize: Materializer
) -> DataFrame:
    """Deduplicate segments and split oversized buckets. At band width 1, each bucket holds one distinct window."""

    def deduplicate(df: DataFrame) -> DataFrame:
        # The source location only matters for segments without duplicates.
        source_columns = (F.min(name).alias(name) for name in (*ROW_KEY, "start"))
        return materialize(
            df.groupBy("bucket", "anchor", "bytes").agg(
                F.sum("copies").alias("copies"), *source_columns
            )
        )

    segments, bounded_dfs = deduplicate(segments), []
    for width in _BAND_WIDTHS:
        oversized = materialize(
            segments.groupBy("bucket")
            .count()
            .filter(col("count") > bucket_segments)
            .select("bucket")
        )
        if oversized.isEmpty():
            break
        bounded_dfs.append(segments.join(oversized, "bucket", "left_anti"))
        segments = deduplicate(
            _split_into_bands(
                segments.join(oversized, "bucket", "left_semi"), min_bytes, width
            )
        )
    return reduce(DataFrame.unionByName, bounded_dfs, segments)


def _split_into_bands(segments: DataFrame, min_bytes: int, width: int) -> DataFrame:
    """Split segments into bands of anchor offsets, bucketed by the bytes common to all windows in the band."""
    anchor, band = col("anchor"), col("band")
    min_offset = anchor - (length("bytes") - min_bytes)
    bands = sequence(min_offset - min_offset % width, anchor, lit(width))
    high = least(anchor, band + (width - 1))
    low = greatest(min_offset, band)
    return segments.withColumn("band", explode(bands)).select(
        *ROW_KEY,
        "copies",
        (col("start") + anchor - high).alias("start"),
        high.alias("anchor"),
        xxhash64(
            band, substring("bytes", anchor - band + 1, min_bytes - width + 1)
        ).alias("bucket"),
        substring("bytes", anchor - high + 1, high - low + min_bytes).alias("bytes"),
    )


def _find_runs(min_bytes: int, batches: Batches) -> Batches:
    for batch in batches:
        data, text_offsets = to_byte_buffer(batch["text"])
        for start, stop, anchor, seed in _iter_anchored_runs(data, min_bytes):
            # The texts were scanned as one buffer, so drop windows that extend outside the anchor's document.
            row = np.searchsorted(text_offsets, anchor, "right") - 1
            start, stop = np.maximum(start, text_offsets[row]), np.minimum(
                stop, text_offsets[row + 1] - min_bytes + 1
            )
            runs = [
                values[stop > start]
                for values in (row, start, stop - start, anchor - start, seed)
            ]
            row, start, n_windows, offset, seed = runs

            copies = _count_consecutive_copies(
                data,
                start,
                n_windows,
                find_run_offsets(row, n_windows, offset, seed),
                min_bytes,
            )
            int_columns = {
                "start": start - text_offsets[row],
                "windows": n_windows,
                "anchor": offset,
                "copies": copies,
            }
            columns = {name: batch[name].take(row) for name in ROW_KEY}
            columns |= {
                name: values.astype(np.int32) for name, values in int_columns.items()
            }
            yield pa.record_batch(columns | {"seed": seed.view(np.int64)}).filter(
                copies > 0
            )


def _count_consecutive_copies(
    data: np.ndarray,
    start: np.ndarray,
    n_windows: np.ndarray,
    group_offsets: np.ndarray,
    min_bytes: int,
) -> np.ndarray:
    """Count consecutive identical runs (one per period in periodic text). The first gets the count, the rest 0."""
    is_duplicate = np.ones(len(start), bool)
    is_duplicate[group_offsets[:-1]] = False
    for period in np.unique(n_windows[is_duplicate]).tolist():
        runs = np.flatnonzero(is_duplicate & (n_windows == period))
        size = period + min_bytes - 1
        first = start[runs[0]]
        end = start[runs[-1]] + size
        mismatches = lengths_to_offsets(
            data[first:end] != data[first - period : end - period]
        )
        is_duplicate[runs] = (
            mismatches[start[runs] - first + size] == mismatches[start[runs] - first]
        )
    copies = np.zeros(len(start), np.int64)
    copies[~is_duplicate] = np.diff(np.flatnonzero(~is_duplicate), append=len(start))
    return copies


def _iter_anchored_runs(
    data: np.ndarray, min_bytes: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each run's start window, stop window (exclusive), anchor and seed hash, one block at a time."""
    for block_start in range(0, len(data) - min_bytes + 1, _BLOCK_WINDOWS):
        block = data[block_start : block_start + _BLOCK_WINDOWS + min_bytes - 1]
        hashes = mix64(np.ndarray(len(block) - 7, "<u8", block, strides=(1,)).copy())
        seed_bytes = 8
        while 2 * seed_bytes <= min(_SEED_BYTES, min_bytes):
            hashes = (
                hashes[:-seed_bytes] * np.uint64(2 * seed_bytes + 1)
                + hashes[seed_bytes:]
            )
            seed_bytes *= 2

        # Pack the position into the low bits, so the minimum hash includes its position and ties go to the leftmost.
        minimizers = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        covered = 1
        seeds_per_window = min_bytes - seed_bytes + 1
        while step := min(covered, seeds_per_window - covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        run_offsets = find_run_offsets(minimizers)
        anchors = (minimizers[run_offsets[:-1]] % (1 << _POSITION_BITS)).astype(
            np.int64
        )
        yield block_start + run_offsets[:-1], block_start + run_offsets[
            1:
        ], block_start + anchors, hashes[anchors]


def _extract_segments(min_bytes: int, batches: Batches) -> Batches:
    for batch in batches:
        data, text_offsets = to_byte_buffer(batch["text"])
        text = memoryview(data)
        all_runs = batch["runs"].flatten()
        all_rows = batch["runs"].value_parent_indices().to_numpy()
        for batch_start in range(0, len(all_runs), _BATCH_ROWS):
            runs, rows = (
                all_runs[batch_start : batch_start + _BATCH_ROWS],
                all_rows[batch_start : batch_start + _BATCH_ROWS],
            )
            starts = text_offsets[rows] + runs.field("start").to_numpy()
            stops = starts + runs.field("windows").to_numpy() + min_bytes - 1
            segments = [
                text[start:stop].tobytes()
                for start, stop in zip(starts.tolist(), stops.tolist())
            ]
            columns = {name: batch[name].take(rows) for name in ROW_KEY}
            columns |= {
                name: runs.field(name) for name in ("start", "anchor", "copies")
            }
            yield pa.record_batch(
                columns
                | {
                    "bucket": runs.field("seed"),
                    "bytes": pa.array(segments, pa.binary()),
                }
            )


def _find_unique_windows(
    min_bytes: int, segments: pa.RecordBatch, buckets: np.ndarray
) -> Batches:
    """Yield the ranges of windows that occur in no other segment of the same bucket."""
    data, segment_offsets = to_byte_buffer(segments["bytes"])
    anchor = segments["anchor"].to_numpy()
    n_windows = np.diff(segment_offsets) - min_bytes + 1
    forward_rank, forward_lcp = _rank_suffixes(
        data, segment_offsets[:-1] + anchor, min_bytes, buckets
    )
    backward_rank, backward_lcp = _rank_suffixes(
        data[::-1], len(data) - segment_offsets[:-1] - anchor, min_bytes, buckets
    )

    is_unique = np.zeros((len(anchor), n_windows.max() + 2), bool)
    for offset in range(anchor.max() + 1):
        rows = np.flatnonzero((offset <= anchor) & (offset > anchor - n_windows))
        forward_group = np.cumsum(forward_lcp < min_bytes - offset)[forward_rank[rows]]
        backward_group = np.cumsum(backward_lcp < offset)[backward_rank[rows]]
        _, first_indices, counts = np.unique(
            forward_group << 32 | backward_group, return_index=True, return_counts=True
        )
        unique_rows = rows[first_indices[counts == 1]]
        is_unique[unique_rows, anchor[unique_rows] - offset + 1] = True
    is_unique[segments["copies"].to_numpy() > 1] = False

    row, boundaries = (
        values.astype(np.int32)
        for values in np.nonzero(is_unique[:, 1:] != is_unique[:, :-1])
    )
    row, start, stop = row[::2], boundaries[::2], boundaries[1::2]
    columns = {name: segments[name].take(row) for name in ROW_KEY}
    yield pa.record_batch(
        columns
        | {"start": segments["start"].to_numpy()[row] + start, "windows": stop - start}
    )


def _rank_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int, buckets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the suffix ranks and LCP array. Bytes past a segment's end only break ties that do not affect matches."""
    width = depth + -depth % 8
    suffixes = sliding_window_view(
        np.concatenate((data, np.zeros(width, np.uint8))), width
    )[starts]
    order, lcp = suffix_array(suffixes, buckets)
    return np.argsort(order), lcp


def _boundaries_to_spans(
    boundaries: np.ndarray, min_bytes: int
) -> list[tuple[int, int]]:
    """Return the maximal byte ranges covered by repeated windows."""
    spans: list[tuple[int, int]] = []
    for first, end in boundaries.reshape(-1, 2).tolist():
        if first < end:
            start = spans.pop()[0] if spans and first <= spans[-1][1] else first
            spans.append((start, end + min_bytes - 1))
    return spans


def _remove_spans(
    text: bytes, spans: list[tuple[int, int]], whole_characters: bool
) -> bytes:
    if not spans:
        return text
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    fragments = [
        text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    ]
    return b"".join(
        fragment.decode(errors="ignore").encode() if whole_characters else fragment
        for fragment in fragments
    )
