"""Schemas, keys and default durations shared across the layers."""

from datetime import timedelta

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(*schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `schemas`, followed by `columns`."""
    base_fields = [field for schema in schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The columns produced by Spark's Kafka source.
MESSAGE_SCHEMA = build_schema(
    key=BinaryType(),
    value=BinaryType(),
    topic=StringType(),
    partition=IntegerType(),
    offset=LongType(),
    timestamp=TimestampType(),
    timestampType=IntegerType(),
)

# The fields of an event, in payload order.
EVENT_SCHEMA = build_schema(
    user_id=IntegerType(),
    event_type=StringType(),
    timestamp=TimestampType(),
    event_id=StringType(),
)

# A parsed event with its arrival id, batch number and arrival time.
ARRIVAL_SCHEMA = build_schema(
    build_schema(
        arrival_id=LongType(), batch_no=IntegerType(), received_at=TimestampType()
    ),
    EVENT_SCHEMA,
)

SILVER_SCHEMA = build_schema(EVENT_SCHEMA, event_date=DateType())

GOLD_SCHEMA = build_schema(
    window_start=TimestampType(),
    window_end=TimestampType(),
    event_type=StringType(),
    event_count=LongType(),
)

# A count for a window and event type, with the range of snapshots in which it was valid.
GOLD_HISTORY_SCHEMA = build_schema(
    GOLD_SCHEMA, first_snapshot=LongType(), last_snapshot=LongType()
)

# A message rejected from silver, with its parsed fields, raw payload and rejection reason.
QUARANTINE_SCHEMA = build_schema(
    build_schema(
        topic=StringType(),
        partition=IntegerType(),
        offset=LongType(),
        sent_at=TimestampType(),
    ),
    EVENT_SCHEMA,
    value=BinaryType(),
    status=StringType(),
)

MESSAGE_POSITION_COLUMNS = ("topic", "partition", "offset")
EVENT_KEY = ("event_id",)
SILVER_KEY = ("event_id", "event_date")
GOLD_KEY = ("window_start", "window_end", "event_type")
REQUIRED_FIELDS = ("event_id", "event_type", "timestamp")

# Total orderings, so "first" and "last" are deterministic regardless of partitioning.
MESSAGE_ORDER = ("sent_at", *MESSAGE_POSITION_COLUMNS)
ARRIVAL_ORDER = ("batch_no", "arrival_id")
EVENT_ORDER = ("timestamp", "event_id", "event_date")

# The topic that producers send events to.
DEFAULT_TOPIC = "user_events"

# The known event types, in funnel order.
VIEW, CLICK, PURCHASE = KNOWN_TYPES = ("view", "click", "purchase")

# The duration of gold's tumbling windows.
WINDOW = timedelta(minutes=10)

# How far an event may lag behind the maximum event time before it is considered late.
WATERMARK_DELAY = timedelta(minutes=10)

# How far a client's clock may run ahead before its timestamps are no longer trusted.
CLOCK_SKEW_TOLERANCE = timedelta(minutes=10)

# The maximum inactivity gap within a session.
VISIT_GAP = timedelta(minutes=30)


def select_event_fields(*names: str) -> StructType:
    """Return a subset of the event schema, for jobs that only need to parse some fields."""
    return StructType([EVENT_SCHEMA[name] for name in names])
