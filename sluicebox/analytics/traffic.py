"""Event volume over time."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
)

from sluicebox.functions.clock import (
    DAY,
    HOUR,
    period_number,
    period_start,
    truncate_timestamp,
    utc_date,
)
from sluicebox.functions.predicates import TYPE_COUNT_COLUMNS, type_count_aggregates
from sluicebox.model import WINDOW
from sluicebox.operators.windows import (
    explode_grains,
    fill_missing_periods,
    top_per_group,
    count_by_window,
)


def daily_counts(events: DataFrame) -> DataFrame:
    """Count events by event date and type."""
    return events.groupBy("event_date", "event_type").agg(
        count("*").alias("event_count")
    )


def roll_up(window_counts: DataFrame) -> DataFrame:
    """Roll up current window counts by hour, by day and overall. A null `event_type` marks the total across types."""
    period_starts = {
        "hour": truncate_timestamp("window_start", HOUR),
        "day": truncate_timestamp("window_start", DAY),
        "all": lit(None).cast("timestamp"),
    }
    return (
        window_counts.select(explode_grains(period_starts), "event_type", "event_count")
        .withColumn("event_type", explode(array("event_type", lit(None))))
        .groupBy("grain", "period_start", "event_type")
        .agg(F.sum("event_count").alias("event_count"))
    )


def chart_series(events: DataFrame, length: timedelta = WINDOW) -> DataFrame:
    """Build a gap-filled series for days with events: counts by type, daily running total and 1-hour moving average."""
    windows_per_hour = max(HOUR // length, 1)
    count_cols = [*TYPE_COUNT_COLUMNS, "total"]
    counts = events.groupBy(period_number("timestamp", length).alias("period")).agg(
        *type_count_aggregates(), count("*").alias("total")
    )
    # Explode each window's total over the following hour to compute the trailing sum without a global sort.
    with_trailing_sum = (
        counts.withColumn("lag", explode(sequence(lit(0), lit(windows_per_hour - 1))))
        .groupBy((col("period") + col("lag")).alias("period"))
        .agg(
            F.sum("total").alias("trailing"),
            *[
                F.sum(when(col("lag") == 0, col(name))).alias(name)
                for name in count_cols
            ],
        )
    )
    day_window = Window.partitionBy("day")
    return (
        fill_missing_periods(with_trailing_sum, length)
        .withColumn("day_total", F.sum("total").over(day_window.orderBy("period")))
        .withColumn("has_events", F.max("total").over(day_window) > 0)
        .filter("has_events")
        .select(
            period_start(col("period"), length).alias("window_start"),
            *TYPE_COUNT_COLUMNS,
            (col("total") - sum(col(name) for name in TYPE_COUNT_COLUMNS)).alias(
                "other_count"
            ),
            "day_total",
            (col("trailing") / windows_per_hour).alias("hour_average"),
        )
    )


def busiest_windows(
    events: DataFrame, places: int = 3, length: timedelta = WINDOW
) -> DataFrame:
    """Return the top windows by event count per UTC day and event type, breaking ties by earliest start."""
    counts = count_by_window(events, length).withColumn(
        "window_date", utc_date("window_start")
    )
    order = [desc("event_count"), asc("window_start")]
    ranked = top_per_group(counts, ["window_date", "event_type"], order, places)
    return ranked.select(
        "window_date", "event_type", "place", "window_start", "event_count"
    )


def hourly_anomalies(
    events: DataFrame, baseline_days: int = 7, deviations: int = 3
) -> DataFrame:
    """Classify each hour as spike, drop or normal relative to the same hour on the preceding days.

    A day is classified only if it and all its baseline days have events. This avoids false spikes at the
    start of the dataset or on isolated dates.
    """
    counts = events.groupBy(period_number("timestamp", HOUR).alias("period")).agg(
        count("*").alias("event_count")
    )
    baseline_window = (
        Window.partitionBy(pmod("period", lit(24)))
        .orderBy("day")
        .rangeBetween(-baseline_days, -1)
    )
    event_count = col("event_count").cast("decimal(18, 0)")
    with_baseline = fill_missing_periods(counts, HOUR).withColumns(
        {
            "days": count("*").over(baseline_window),
            "sum": F.sum(event_count).over(baseline_window),
            "squares": F.sum(event_count * event_count).over(baseline_window),
        }
    )

    # Evaluate the z-score test in integer arithmetic so rounding cannot misclassify a count exactly at the threshold.
    n = baseline_days
    scaled_deviation = n * event_count - col("sum")
    scaled_variance = n * col("squares") - col("sum") * col("sum")
    is_anomaly = (
        n - 1
    ) * scaled_deviation * scaled_deviation > deviations**2 * n * scaled_variance
    return with_baseline.filter(col("days") == n).select(
        period_start(col("period"), HOUR).alias("hour_start"),
        "event_count",
        (col("sum").cast("double") / n).alias("baseline_mean"),
        sqrt(scaled_variance.cast("double") / (n * (n - 1))).alias("baseline_stddev"),
        when(~is_anomaly, "normal")
        .when(scaled_deviation > 0, "spike")
        .otherwise("drop")
        .alias("verdict"),
    )
