"""Plans that analyze user journeys: funnels, sessions, transitions and attribution."""

from pyspark.sql import DataFrame, SparkSession

from sluicebox.analytics import journeys
from sluicebox.analytics.reach import purchase_reach
from sluicebox.plans import sql
from sluicebox.plans.workspace import SILVER

_IN_USER_ORDER = (
    "WINDOW in_order AS (PARTITION BY user_id ORDER BY timestamp, event_id, event_date)"
)


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users per day who viewed, then clicked, then purchased."""
    return journeys.daily_funnel(SILVER.read(spark, data_dir))


CONVERSION_FUNNEL_SQL = f"""
WITH {sql.USER_EVENTS},
viewed AS (
    SELECT event_date, user_id, min(timestamp) AS viewed_at FROM user_events WHERE event_type = 'view' GROUP BY ALL
),
clicked AS (
    SELECT event_date, user_id, min(timestamp) AS clicked_at
    FROM user_events JOIN viewed USING (event_date, user_id)
    WHERE event_type = 'click' AND timestamp >= viewed_at GROUP BY ALL
),
bought AS (
    SELECT event_date, user_id, min(timestamp) AS bought_at
    FROM user_events JOIN clicked USING (event_date, user_id)
    WHERE event_type = 'purchase' AND timestamp >= clicked_at GROUP BY ALL
)
SELECT event_date, count(viewed_at) AS viewers, count(clicked_at) AS clickers, count(bought_at) AS buyers,
       buyers / viewers AS conversion
FROM viewed LEFT JOIN clicked USING (event_date, user_id) LEFT JOIN bought USING (event_date, user_id)
GROUP BY event_date
"""


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sessions, split at gaps over 30 minutes, with event count, purchase count and entry type."""
    return journeys.sessions(SILVER.read(spark, data_dir))


USER_SESSIONS_SQL = f"""
WITH {sql.USER_EVENTS},
paused AS (SELECT *, timestamp - lag(timestamp) OVER in_order AS pause FROM user_events {_IN_USER_ORDER}),
numbered AS (
    SELECT *, (count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER in_order + 1)::INTEGER AS session_no
    FROM paused {_IN_USER_ORDER}
)
SELECT user_id, session_no, min(timestamp) AS first_event, max(timestamp) AS last_event,
       count(*) AS event_count, count(*) FILTER (event_type = 'purchase') AS purchase_count,
       first(event_type ORDER BY timestamp, event_id, event_date) AS entry_type
FROM numbered GROUP BY user_id, session_no
"""


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and mean time gap of each transition between event types within a session."""
    return journeys.transitions(SILVER.read(spark, data_dir))


EVENT_TRANSITIONS_SQL = f"""
WITH {sql.USER_EVENTS},
steps AS (
    SELECT event_type AS from_type, lead(event_type) OVER in_order AS to_type,
           (epoch_us(lead(timestamp) OVER in_order) - epoch_us(timestamp)) / 1e6 AS gap
    FROM user_events {_IN_USER_ORDER}
)
SELECT from_type, to_type, count(*) AS transition_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share, avg(gap) AS mean_gap_seconds
FROM steps WHERE gap <= 1800 GROUP BY from_type, to_type
"""


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the same user's last click in the preceding 24 hours."""
    return journeys.attributed_purchases(SILVER.read(spark, data_dir))


PURCHASE_ATTRIBUTION_SQL = f"""
WITH {sql.USER_EVENTS},
clicks AS (
    SELECT user_id, timestamp, max(event_id) AS event_id FROM user_events WHERE event_type = 'click' GROUP BY ALL
)
SELECT purchases.event_id, event_date, purchases.user_id, purchases.timestamp AS purchase_time,
       CASE WHEN clicks.timestamp >= purchase_time - INTERVAL 24 HOUR THEN clicks.event_id END AS click_id,
       CASE WHEN clicks.timestamp >= purchase_time - INTERVAL 24 HOUR THEN clicks.timestamp END AS click_time
FROM (FROM silver WHERE event_type = 'purchase') AS purchases
ASOF LEFT JOIN clicks ON clicks.user_id = purchases.user_id AND purchases.timestamp >= clicks.timestamp
"""


def purchase_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each event type, the probability that the session reaches a purchase in any number of steps."""
    return purchase_reach(SILVER.read(spark, data_dir))
