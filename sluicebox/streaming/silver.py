"""Silver layer: one validated, deduplicated row per event.

Validation runs before deduplication, so an invalid record cannot cause its correction to be dropped as a duplicate.
The insert-only merge is a second safeguard: it keeps writes idempotent across retries and checkpoint loss.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from sluicebox.model import (
    CLOCK_SKEW_TOLERANCE,
    MESSAGE_ORDER,
    REQUIRED_FIELDS,
    SILVER_KEY,
    WATERMARK_DELAY,
)
from sluicebox.operators.parsing import parse_messages, with_event_date
from sluicebox.operators.projection import with_pushdown_barrier
from sluicebox.operators.pruning import Footprint
from sluicebox.operators.quality import (
    Rules,
    first_failed_rule,
    is_future_event,
    is_valid,
    parse_valid_events,
)
from sluicebox.sinks.merge import insert_if_absent
from sluicebox.sources.layers import payload_schema
from sluicebox.sources.table import BatchId, Table
from sluicebox.streaming.dedup import (
    STATUS_COLUMN,
    DedupBatch,
    repartition_by_row_hash,
    start_bounded_dedup,
    start_dedup,
    start_timely_dedup,
    with_row_hash,
)
from sluicebox.streaming.runner import Run


@dataclass(frozen=True)
class WatermarkGuard:
    """Settings for protecting the watermark from clock skew and quarantining rejected messages.

    aside: a `quarantine_table`. Its `status` is the first match among invalid, future, a rule's name, late and duplicate.
    tolerance: how far an event time may be ahead of its message's send time.
    rules: additional rules, keyed by the status given to failing messages. These messages do not advance the watermark.
    forget_ids: bound the state by evicting ids behind the watermark. An evicted id that reappears is inserted again
        only if it has a different date.

    Every message is written to silver or quarantine, except for duplicates by id and date that only the merge detects.
    """

    aside: Table
    delay: timedelta = WATERMARK_DELAY
    tolerance: timedelta = CLOCK_SKEW_TOLERANCE
    rules: Rules = field(default_factory=dict)
    forget_ids: bool = False


def start_cleanse(
    messages: DataFrame,
    silver: Table,
    run: Run,
    guard: WatermarkGuard | None = None,
    required: Sequence[str] = REQUIRED_FIELDS,
) -> StreamingQuery:
    """Parse and validate raw messages, and merge the first message per event id into silver.

    The table schema determines which fields are parsed. Without a guard, no row is late and ids are never evicted.
    """
    if guard is None:
        return start_merge(
            parse_valid_events(messages, payload_schema(silver), required),
            silver,
            run,
            MESSAGE_ORDER,
        )

    def write_batch(dedup_batch: DedupBatch, batch_id: BatchId) -> None:
        _insert_new_events(
            dedup_batch.firsts, silver, dedup_batch.dates, is_cached=True
        )
        guard.aside.append_once(
            dedup_batch.others.fillna({STATUS_COLUMN: "duplicate"}), batch_id
        )

    for table in (silver, guard.aside):
        table.create(messages.sparkSession)
    is_not_future = ~is_future_event(guard.tolerance, "sent_at").eqNullSafe(True)
    status = first_failed_rule(
        {"invalid": is_valid(required), "future": is_not_future, **guard.rules}
    )
    schema = payload_schema(silver)
    events = parse_messages(messages, schema).select(
        *MESSAGE_ORDER, "value", *schema.names, status.alias(STATUS_COLUMN)
    )
    hashed_events = (
        with_row_hash(events)
        if guard.forget_ids
        else _repartition_for_exchange_reuse(events, run)
    )
    start_query = start_bounded_dedup if guard.forget_ids else start_timely_dedup
    return start_query(hashed_events, write_batch, run, MESSAGE_ORDER, guard.delay)


def start_single_hop(
    messages: DataFrame, table: Table, run: Run, guard: WatermarkGuard | None = None
) -> StreamingQuery:
    """Parse raw messages and deduplicate by event id without validation. Null ids are treated as equal."""
    return start_cleanse(messages, table, run, guard, required=())


def start_merge(
    events: DataFrame,
    silver: Table,
    run: Run,
    order_by: Sequence[str],
    delay: timedelta | None = None,
    forget_ids: bool = False,
) -> StreamingQuery:
    """Insert the first parsed row per event id, sorted by `order_by`, unless its key already exists in silver.

    With a `delay`, late rows are dropped, so event times must be reliable. See `WatermarkGuard` for `forget_ids`.
    """
    if forget_ids and delay is None:
        raise ValueError("ids can only be forgotten behind a watermark; give a delay")
    silver.create(events.sparkSession)
    events = events.select(*order_by, *payload_schema(silver).names)
    if delay is None:
        return start_dedup(
            events,
            lambda deduplicated_df, _batch_id: _insert_new_events(
                deduplicated_df, silver
            ),
            run,
            order_by,
        )

    def write_batch(dedup_batch: DedupBatch, _batch_id: BatchId) -> None:
        _insert_new_events(
            dedup_batch.firsts, silver, dedup_batch.dates, is_cached=forget_ids
        )

    start_query = start_bounded_dedup if forget_ids else start_timely_dedup
    return start_query(events, write_batch, run, order_by, delay)


def _insert_new_events(
    events: DataFrame,
    silver: Table,
    dates: Footprint | None = None,
    is_cached: bool = False,
) -> None:
    events_with_date = with_event_date(events)
    insert_if_absent(
        events_with_date,
        silver,
        SILVER_KEY,
        nulls_match=True,
        is_cached=is_cached,
        footprint=dates,
    )


def _repartition_for_exchange_reuse(events: DataFrame, run: Run) -> DataFrame:
    """Add a shuffle exchange that two plan branches can reuse, which is far cheaper than parsing in each.

    Partitioning by a hash of the row's origin avoids skew from heavily duplicated events. Reuse requires identical
    subplans, so nothing from either branch may be pushed below the exchange.
    """
    repartitioned_df = repartition_by_row_hash(with_row_hash(events), run)
    return with_pushdown_barrier(
        repartitioned_df, {name: col(name) for name in events.columns}
    )
