"""Audience analytics plans: user counts, engagement, retention and purchase propensity."""

from pyspark.sql import DataFrame, SparkSession

from sluicebox.analytics import engagement
from sluicebox.analytics.propensity import backtest_propensity
from sluicebox.analytics.segments import segment_users
from sluicebox.maintenance.reports import SILVER_REPORTS
from sluicebox.plans import sql
from sluicebox.plans.workspace import SILVER, Workspace


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily KPI table: active users, new users, buyers, and click and purchase rates."""
    return Workspace(spark, data_dir).write_report(SILVER_REPORTS["kpis"])


DAILY_KPIS_SQL = """
WITH joined AS (SELECT user_id, min(event_date) AS first_date FROM silver_events GROUP BY ALL)
SELECT event_date, count(*) FILTER (event_type = 'view') AS view_count,
       count(*) FILTER (event_type = 'click') AS click_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (event_date = first_date) AS new_users,
       count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers,
       click_count / nullif(view_count, 0) AS click_rate, purchase_count / nullif(click_count, 0) AS purchase_rate
FROM silver_events LEFT JOIN joined USING (user_id) GROUP BY event_date
"""


def top_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active users per day and their share of that day's events."""
    return engagement.top_users(SILVER.read(spark, data_dir))


TOP_USERS_DAILY_SQL = """
WITH counts AS (
    SELECT event_date, user_id, count(*) AS event_count,
           count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS day_share
    FROM silver_events GROUP BY event_date, user_id
)
SELECT event_date,
       (row_number() OVER (PARTITION BY event_date ORDER BY event_count DESC, user_id))::INTEGER AS place,
       user_id, event_count, day_share
FROM counts WHERE user_id IS NOT NULL QUALIFY place <= 10
"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily, 7-day and 28-day active user counts, and stickiness (daily / 28-day)."""
    return engagement.rolling_users(SILVER.read(spark, data_dir))


ROLLING_ACTIVE_USERS_SQL = f"""
WITH {sql.USER_EVENTS}, active AS (SELECT DISTINCT user_id, event_date AS active_date FROM user_events)
SELECT event_date, count(DISTINCT user_id) FILTER (active_date = event_date) AS users_1d,
       count(DISTINCT user_id) FILTER (active_date > event_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d, users_1d / users_28d AS stickiness
FROM (SELECT DISTINCT event_date FROM user_events) JOIN active ON event_date - active_date BETWEEN 0 AND 27
GROUP BY event_date
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-N retention for each daily cohort of new users."""
    return engagement.retention(SILVER.read(spark, data_dir))


COHORT_RETENTION_SQL = f"""
WITH {sql.USER_EVENTS},
members AS (SELECT user_id, min(event_date) AS cohort_date FROM user_events GROUP BY ALL),
cohorts AS (SELECT cohort_date, count(*) AS cohort_size FROM members GROUP BY ALL)
SELECT cohort_date, (event_date - cohort_date)::INTEGER AS days_since, count(DISTINCT user_id) AS active_users,
       cohort_size, active_users / cohort_size AS retention
FROM user_events JOIN members USING (user_id) JOIN cohorts USING (cohort_date)
GROUP BY cohort_date, days_since, cohort_size
"""


def user_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feature table: each user's recent activity as of the end of each active day."""
    return Workspace(spark, data_dir).write_report(SILVER_REPORTS["features"])


USER_DAILY_FEATURES_SQL = f"""
WITH {sql.USER_EVENTS},
counts AS (SELECT user_id, event_date AS past_date, event_type, count(*) AS n FROM user_events GROUP BY ALL),
past AS (
    SELECT *, event_date - past_date AS age
    FROM (SELECT DISTINCT user_id, event_date FROM user_events) JOIN counts USING (user_id) WHERE age >= 0
)
SELECT user_id, event_date,
       coalesce(sum(n) FILTER (age < 7 AND event_type = 'view'), 0)::BIGINT AS views_7d,
       coalesce(sum(n) FILTER (age < 7 AND event_type = 'click'), 0)::BIGINT AS clicks_7d,
       coalesce(sum(n) FILTER (age < 7 AND event_type = 'purchase'), 0)::BIGINT AS purchases_7d,
       (count(DISTINCT age) FILTER (age < 7))::INTEGER AS active_days_7d, sum(n)::BIGINT AS events_to_date,
       (min(age) FILTER (event_type = 'purchase'))::INTEGER AS days_since_purchase
FROM past GROUP BY user_id, event_date
"""


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compact daily user sketches, then estimate daily, weekly and total active users from the sketches alone."""
    sketches_df = Workspace(spark, data_dir).write_report(
        SILVER_REPORTS["user-sketches"]
    )
    return engagement.estimate_users(sketches_df)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by their view, click and purchase activity."""
    return segment_users(SILVER.read(spark, data_dir))


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's purchase probability for the final week, predicted from earlier data, and the actual outcome."""
    return backtest_propensity(SILVER.read(spark, data_dir))
