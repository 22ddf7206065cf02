"""Ingestion metrics for topic-to-bronze completeness, skew and latency."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    octet_length,
    percentile_approx,
    unix_micros,
    when,
    zeroifnull,
)

from sluicebox.functions import bits
from sluicebox.functions.clock import (
    MINUTE,
    SECOND,
    to_micros,
    truncate_timestamp,
    utc_date,
)
from sluicebox.model import MESSAGE_POSITION_COLUMNS, select_event_fields
from sluicebox.operators.joins import broadcast_if_small
from sluicebox.operators.parsing import parse_messages
from sluicebox.operators.sequences import match_as_of
from sluicebox.operators.sketches import estimate_frequent_values
from sluicebox.session import materialize

TOPIC_PARTITION_KEY = ["topic", "partition"]


def find_offset_gaps(bronze: DataFrame, topic_df: DataFrame) -> DataFrame:
    """Return the gaps between stored offsets, with the number of messages still recoverable from the topic.

    An as-of join matches each offset range to the end of the preceding stored range. Each resulting group
    contains any topic-only ranges, followed by the stored range that closes the gap.
    """
    ranges_df = materialize(_compute_offset_ranges(bronze, topic_df))
    stored_ends_df = ranges_df.filter("is_stored").select(
        *TOPIC_PARTITION_KEY, col("last").alias("end")
    )
    matched_df = match_as_of(
        ranges_df.unionByName(stored_ends_df, allowMissingColumns=True),
        keys=TOPIC_PARTITION_KEY,
        position=coalesce("end", col("first") - 1),
        is_probe=col("end").isNull(),
        carry=["end"],
    )
    recoverable_count = when(col("is_stored"), 0).otherwise(
        col("last") - col("first") + 1
    )
    gaps_df = matched_df.groupBy(
        *TOPIC_PARTITION_KEY, (col("match.end") + 1).alias("first_missing")
    ).agg(
        F.min(when(col("is_stored"), col("first") - 1)).alias("last_missing"),
        F.sum(recoverable_count).alias("recoverable_count"),
    )
    missing_count = (col("last_missing") - col("first_missing") + 1).alias(
        "missing_count"
    )
    gap_sizes_df = gaps_df.select(
        *TOPIC_PARTITION_KEY,
        "first_missing",
        "last_missing",
        missing_count,
        "recoverable_count",
    )
    return gap_sizes_df.filter(col("missing_count") > 0)


def compute_backlog(topic_df: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return the latest bronze offset, latest topic offset and backlog metrics for each partition."""
    stored_offsets_df = _get_max_stored_offsets(bronze)
    is_pending = col("stored_offset").isNull() | (col("offset") > col("stored_offset"))
    backlog_df = (
        topic_df.join(
            broadcast_if_small(stored_offsets_df), TOPIC_PARTITION_KEY, "left"
        )
        .groupBy(TOPIC_PARTITION_KEY)
        .agg(
            F.max("offset").alias("latest_offset"),
            count_if(is_pending).alias("pending_messages"),
            F.sum(when(is_pending, _value_bytes())).alias("pending_bytes"),
            F.min(when(is_pending, col("timestamp"))).alias("oldest_pending"),
        )
    )
    return stored_offsets_df.join(backlog_df, TOPIC_PARTITION_KEY, "full").fillna(
        0, ["pending_messages", "pending_bytes"]
    )


def with_missing_reason(missing_df: DataFrame, bronze: DataFrame) -> DataFrame:
    """Add `reason`, classifying each message missing from bronze as `new_partition`, `tail` or `hole`."""
    reason = (
        when(col("stored_offset").isNull(), "new_partition")
        .when(col("offset") > col("stored_offset"), "tail")
        .otherwise("hole")
    )
    joined_df = missing_df.join(
        broadcast_if_small(_get_max_stored_offsets(bronze)), TOPIC_PARTITION_KEY, "left"
    )
    return joined_df.select(*missing_df.columns, reason.alias("reason"))


def throughput(bronze: DataFrame) -> DataFrame:
    """Return daily message count, bytes, max message size, peak per-minute count and topic share per partition."""
    messages = bronze.select(
        *MESSAGE_POSITION_COLUMNS,
        truncate_timestamp("timestamp", MINUTE).alias("minute"),
        _value_bytes().alias("size"),
    )
    per_minute_df = (
        messages.distinct()
        .groupBy(*TOPIC_PARTITION_KEY, "minute")
        .agg(
            count("*").alias("messages"),
            F.sum("size").alias("bytes"),
            F.max("size").alias("largest"),
        )
    )
    daily_df = per_minute_df.groupBy(
        *TOPIC_PARTITION_KEY, utc_date("minute").alias("message_date")
    ).agg(
        F.sum("messages").alias("message_count"),
        F.sum("bytes").alias("total_bytes"),
        F.max("largest").alias("max_bytes"),
        F.max("messages").alias("peak_minute_count"),
    )
    topic_count = F.sum("message_count").over(
        Window.partitionBy("topic", "message_date")
    )
    return daily_df.withColumn("topic_share", col("message_count") / topic_count)


def delay_quantiles(
    messages: DataFrame, percents: Sequence[int] = (50, 90, 99), accuracy: int = 2_000
) -> DataFrame:
    """Return daily quantiles of event-to-message delay in seconds, with relative rank error up to 1 / `accuracy`."""
    delay = (unix_micros("sent_at") - unix_micros("timestamp")) / to_micros(SECOND)
    quantiles = percentile_approx(
        delay, [percent / 100 for percent in percents], accuracy
    )
    daily_df = (
        parse_messages(messages, select_event_fields("timestamp"))
        .filter(col("timestamp").isNotNull())
        .groupBy(utc_date("sent_at").alias("message_date"))
        .agg(count("*").alias("row_count"), quantiles.alias("quantiles"))
    )
    quantile_columns = [
        col("quantiles")[i].alias(f"p{percent}_seconds")
        for i, percent in enumerate(percents)
    ]
    return daily_df.select("message_date", "row_count", *quantile_columns)


def hot_keys(
    messages: DataFrame, share: float = 0.0015, error: float = 0.00025
) -> DataFrame:
    """Return user and event IDs estimated to occur in at least `share` of the messages that have the field."""
    key_schema = select_event_fields("user_id", "event_id")
    return estimate_frequent_values(
        parse_messages(messages, key_schema), key_schema.names, share, error
    )


def _compute_offset_ranges(bronze: DataFrame, topic_df: DataFrame) -> DataFrame:
    """Return contiguous offset ranges, flagged as stored or topic-only. Adjacent ranges are not always merged.

    Offsets are packed into 64-bit bitmaps before the shuffle, which deduplicates them and shuffles up to 64x fewer rows.
    """
    offset = col("offset")
    is_stored = col("is_stored")
    offsets_df = bronze.select(
        *MESSAGE_POSITION_COLUMNS, lit(True).alias("is_stored")
    ).union(topic_df.select(*MESSAGE_POSITION_COLUMNS, lit(False)))
    bitmaps_df = offsets_df.groupBy(
        *TOPIC_PARTITION_KEY, bits.word_base(offset).alias("base")
    ).agg(
        bit_or(when(is_stored, bits.bit_mask(offset)).otherwise(0)).alias("stored"),
        bit_or(bits.bit_mask(offset)).alias("anywhere"),
    )
    bitmap = when(is_stored, col("stored")).otherwise(
        col("anywhere").bitwiseXOR(col("stored"))
    )
    exploded_df = bitmaps_df.withColumn(
        "is_stored", explode(lit([True, False]))
    ).withColumn("word", bitmap)
    return exploded_df.select(
        *TOPIC_PARTITION_KEY,
        "is_stored",
        inline(bits.set_bit_ranges(col("base"), col("word"))),
    )


def _get_max_stored_offsets(bronze: DataFrame) -> DataFrame:
    return materialize(
        bronze.groupBy(TOPIC_PARTITION_KEY).agg(F.max("offset").alias("stored_offset"))
    )


def _value_bytes() -> Column:
    return zeroifnull(octet_length("value")).cast("bigint")
