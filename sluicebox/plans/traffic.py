"""Plans for event volume over time."""

from pyspark.sql import DataFrame, SparkSession

from sluicebox.analytics import traffic
from sluicebox.analytics.forecast import backtest_forecast
from sluicebox.maintenance.reports import SILVER_REPORTS
from sluicebox.operators.windows import get_current_counts
from sluicebox.plans import sql
from sluicebox.plans.workspace import GOLD_LOG, SILVER, Workspace


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily event counts by stored event date and event type."""
    return Workspace(spark, data_dir).write_report(SILVER_REPORTS["daily-counts"])


DAILY_METRICS_SQL = "SELECT event_date, event_type, count(*) AS event_count FROM silver_events GROUP BY ALL"


def gold_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the gold log's current counts by hour, by day and overall, per event type and across all types."""
    return traffic.roll_up(get_current_counts(GOLD_LOG.read(spark, data_dir)))


GOLD_ROLLUP_SQL = f"""
WITH {sql.CURRENT_GOLD},
periods AS (
    SELECT *, 'hour' AS grain, date_trunc('hour', window_start) AS period_start FROM current_gold
    UNION ALL SELECT *, 'day', window_start::DATE::TIMESTAMP FROM current_gold
    UNION ALL SELECT *, 'all', NULL FROM current_gold
)
SELECT grain, period_start, event_type, sum(event_count)::BIGINT AS event_count
FROM periods GROUP BY grain, period_start, ROLLUP (event_type)
"""


def gold_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled 10-minute time series for plotting, pivoted by event type and with running aggregates."""
    return traffic.chart_series(SILVER.read(spark, data_dir))


GOLD_CHART_SERIES_SQL = f"""
WITH {sql.SILVER},
grid AS (
    SELECT day + to_minutes(unnest(range(0, 1440, 10))) AS window_start
    FROM (SELECT DISTINCT timestamp::DATE AS day FROM silver)
),
counts AS (
    SELECT window_start, count(*) FILTER (event_type = 'view') AS view_count,
           count(*) FILTER (event_type = 'click') AS click_count,
           count(*) FILTER (event_type = 'purchase') AS purchase_count,
           count(*) FILTER (event_type NOT IN ('view', 'click', 'purchase')) AS other_count,
           count(event_type) AS total
    FROM grid LEFT JOIN silver ON time_bucket(INTERVAL 10 MINUTE, timestamp) = window_start GROUP BY ALL
)
SELECT * EXCLUDE (total),
       (sum(total) OVER (PARTITION BY window_start::DATE ORDER BY window_start))::BIGINT AS day_total,
       sum(total) OVER (ORDER BY window_start RANGE INTERVAL 50 MINUTE PRECEDING) / 6 AS hour_average
FROM counts
"""


def peak_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest 10-minute windows per day and event type."""
    return traffic.busiest_windows(SILVER.read(spark, data_dir))


PEAK_WINDOWS_SQL = f"""
WITH {sql.SILVER},
counts AS (SELECT {sql.WINDOW_COLUMNS}, event_type, count(*) AS event_count FROM silver GROUP BY ALL)
SELECT window_start::DATE AS window_date, event_type, (row_number() OVER ranking)::INTEGER AS place,
       window_start, event_count
FROM counts
WINDOW ranking AS (PARTITION BY window_start::DATE, event_type ORDER BY event_count DESC, window_start)
QUALIFY place <= 3
"""


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each hour as spike, drop or normal relative to the same hour on the previous seven days."""
    return traffic.hourly_anomalies(SILVER.read(spark, data_dir))


TRAFFIC_ANOMALIES_SQL = f"""
WITH {sql.SILVER},
grid AS (
    SELECT day + to_hours(unnest(range(24))) AS hour_start
    FROM (SELECT DISTINCT timestamp::DATE AS day FROM silver)
),
hours AS (
    SELECT hour_start, count(timestamp) AS event_count
    FROM grid LEFT JOIN silver ON date_trunc('hour', timestamp) = hour_start GROUP BY ALL
),
compared AS (
    SELECT hours.hour_start, hours.event_count, avg(earlier.event_count) AS baseline_mean,
           stddev_samp(earlier.event_count) AS baseline_stddev
    FROM hours JOIN hours AS earlier ON hour(earlier.hour_start) = hour(hours.hour_start)
     AND hours.hour_start::DATE - earlier.hour_start::DATE BETWEEN 1 AND 7
    GROUP BY ALL HAVING count(*) = 7
)
SELECT *, CASE WHEN abs(event_count - baseline_mean) <= 3 * baseline_stddev + 1e-9 THEN 'normal'
               WHEN event_count > baseline_mean THEN 'spike' ELSE 'drop' END AS verdict
FROM compared
"""


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast hourly counts per known event type, using the last week as a holdout set."""
    return backtest_forecast(SILVER.read(spark, data_dir))
