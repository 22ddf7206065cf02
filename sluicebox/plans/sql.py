"""Common table expressions shared by the plans' DuckDB queries. All times are timezone-naive UTC timestamps."""

SILVER_COLUMNS = "user_id, event_type, timestamp, event_id, event_date"

IS_VALID = "(event_id IS NOT NULL AND event_type IS NOT NULL AND timestamp IS NOT NULL)"

WINDOW_COLUMNS = """
    time_bucket(INTERVAL 10 MINUTE, timestamp) AS window_start,
    time_bucket(INTERVAL 10 MINUTE, timestamp) + INTERVAL 10 MINUTE AS window_end"""

_UTC_PROJECTION = "* REPLACE (make_timestamp(epoch_us(timestamp)) AS timestamp)"

TOPIC = f"topic AS (SELECT {_UTC_PROJECTION} FROM topic_messages)"
BRONZE = f"bronze AS (SELECT {_UTC_PROJECTION} FROM bronze_messages)"
SILVER = f"silver AS (SELECT {_UTC_PROJECTION} FROM silver_events)"

USER_EVENTS = (
    f"{SILVER}, user_events AS (SELECT * FROM silver WHERE user_id IS NOT NULL)"
)

CURRENT_GOLD = """
current_gold AS (
    SELECT make_timestamp(epoch_us(window_start)) AS window_start,
           make_timestamp(epoch_us(window_end)) AS window_end, event_type, max(event_count) AS event_count
    FROM gold_snapshots GROUP BY ALL
)"""

ARRIVALS = f"""
arrivals AS (SELECT *, timestamp::DATE AS event_date FROM (SELECT {_UTC_PROJECTION} FROM event_batches)),
valid_arrivals AS (SELECT * FROM arrivals WHERE {IS_VALID})"""

# Depends on `valid_arrivals` and the batch numbers in `arrivals`.
_WATERMARKS = """
watermarks AS (
    SELECT batch_no,
           (SELECT max(timestamp) FROM valid_arrivals WHERE batch_no < batches.batch_no)
               - INTERVAL 10 MINUTE AS watermark
    FROM (SELECT DISTINCT batch_no FROM arrivals) AS batches
),
watermarked AS (
    SELECT *, coalesce(timestamp <= watermark, false) AS is_late
    FROM valid_arrivals JOIN watermarks USING (batch_no)
)"""

WATERMARKED = f"{ARRIVALS}, {_WATERMARKS}"

FINAL_WATERMARK = "(SELECT max(timestamp) - INTERVAL 10 MINUTE FROM valid_arrivals)"

FIRST_ARRIVAL = "QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY batch_no, arrival_id) = 1"
FIRST_MESSAGE = 'QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY sent_at, topic, partition, "offset") = 1'

# Defines `emitted`: the deduplicated rows when the watermark evicts old ids from state. Requires WITH RECURSIVE.
EMITTED = f"""
timely AS (FROM watermarked WHERE NOT is_late),
emitted AS (
    (FROM timely {FIRST_ARRIVAL})
    UNION ALL
    (SELECT timely.* FROM emitted JOIN timely
         ON timely.event_id = emitted.event_id AND timely.watermark >= emitted.timestamp + INTERVAL 10 MINUTE
     QUALIFY row_number() OVER (PARTITION BY timely.event_id ORDER BY timely.batch_no, timely.arrival_id) = 1)
)"""

DEDUP_WITHIN_WATERMARK = f"{WATERMARKED}, {EMITTED}"

# Depends on `messages`; defines `documents`, `parsed` and `cleansed`.
_PARSING = rf"""
documents AS (
    SELECT topic, partition, "offset", timestamp AS sent_at, value,
           CASE WHEN json_type(candidate) = 'OBJECT' THEN candidate END AS document
    FROM (SELECT *, try_cast(try(decode(value)) AS JSON) AS candidate FROM messages)
),
fields AS (
    SELECT *,
           CASE WHEN json_type(document, '$.user_id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(document ->> '$.user_id' AS INTEGER) END AS user_id,
           document ->> '$.event_type' AS event_type,
           document ->> '$.event_id' AS event_id,
           document ->> '$.timestamp' AS time_text,
           CASE WHEN json_type(document, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(time_text AS HUGEINT) * 1000000
                WHEN regexp_matches(time_text, '^\d{{4}}-\d\d-\d\dT\d\d:\d\d')
                THEN epoch_us(try_cast(
                    time_text || CASE WHEN regexp_matches(time_text, 'T.*[Z+-]') THEN '' ELSE 'Z' END
                    AS TIMESTAMPTZ))
           END AS micros
    FROM documents
),
parsed AS (
    SELECT *, timestamp::DATE AS event_date
    FROM (
        SELECT *, CASE WHEN micros BETWEEN 0 AND 253402300799999999
                       THEN make_timestamp(micros::BIGINT) END AS timestamp
        FROM fields
    )
),
cleansed AS (SELECT * FROM parsed WHERE {IS_VALID} {FIRST_MESSAGE})"""

PARSED_TOPIC = f"{TOPIC}, messages AS (FROM topic), {_PARSING}"
PARSED_BRONZE = f"{BRONZE}, messages AS (FROM bronze), {_PARSING}"

IS_FUTURE = "timestamp > sent_at + INTERVAL 10 MINUTE"


def build_guarded_watermark_ctes(period: str, reject_reason_expr: str) -> str:
    """Build CTEs on top of `parsed`: `arrivals` (batched by send period) and `watermarked` (rejected rows excluded)."""
    return f"""
arrivals AS (
    SELECT *, date_trunc('{period}', sent_at) AS batch_no, {reject_reason_expr} AS fault,
           row_number() OVER (ORDER BY sent_at, topic, partition, "offset") AS arrival_id
    FROM parsed
),
valid_arrivals AS (FROM arrivals WHERE fault IS NULL), {_WATERMARKS}"""
