"""Forecast one week of hourly traffic from daily and weekly seasonality.

forecast = mean hourly event count for the weekday x hour-of-day weight x event type share

Hourly counts are first clipped to the outlier bounds for their hour of day, so past spikes and outages are not
projected forward. All event types share one seasonal profile because rare types are too sparse to estimate their
own. Training uses every earlier day that has events, with recent days weighted more heavily.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    percentile,
    pmod,
    struct,
    try_divide,
    zeroifnull,
)

from sluicebox.functions.clock import HOUR, floor_div, period_number, period_start
from sluicebox.functions.predicates import TYPE_COUNT_COLUMNS, type_count_aggregates
from sluicebox.model import KNOWN_TYPES
from sluicebox.operators.windows import fill_missing_periods
from sluicebox.session import materialize

DAYS_PER_WEEK = 7
HOURS_PER_DAY = 24

# Tukey's fences: a count more than this many interquartile ranges outside the quartiles is an outlier.
_IQR_MULTIPLIER = 1.5

# Half-life of the exponential decay used to weight historical observations.
HALF_LIFE_HOURS = 8 * DAYS_PER_WEEK * HOURS_PER_DAY


def backtest_forecast(events: DataFrame) -> DataFrame:
    """Hold out the last seven UTC days and return forecast and actual counts per hour and known event type."""
    hourly_counts = materialize(
        events.groupBy(period_number("timestamp", HOUR).alias("period")).agg(
            *type_count_aggregates()
        )
    )
    last_hour = hourly_counts.agg(F.max("period")).first()[0]
    test_end = (
        0 if last_hour is None else (last_hour // HOURS_PER_DAY + 1) * HOURS_PER_DAY
    )
    test_start = 0 if last_hour is None else test_end - DAYS_PER_WEEK * HOURS_PER_DAY

    history = hourly_counts.filter(col("period") < test_start)
    forecasts = forecast_hours(
        history,
        events.sparkSession.range(test_start, test_end, numPartitions=1).toDF("period"),
    )
    type_structs = [
        struct(
            lit(event_type).alias("event_type"),
            zeroifnull(count_col).alias("actual_count"),
            col("forecast")[count_col].alias("forecast_count"),
        )
        for event_type, count_col in zip(KNOWN_TYPES, TYPE_COUNT_COLUMNS)
    ]
    hour_start = period_start(col("period"), HOUR).alias("hour_start")
    return forecasts.join(hourly_counts, "period", "left").select(
        hour_start, inline(array(*type_structs))
    )


def forecast_hours(history: DataFrame, periods: DataFrame) -> DataFrame:
    """Add a `forecast` struct column to the hourly `periods`, fitted on the per-type counts in `history`."""
    calendar_cols = {
        "hour": pmod("period", lit(HOURS_PER_DAY)),
        "weekday": pmod(floor_div(col("period"), HOURS_PER_DAY), lit(DAYS_PER_WEEK)),
    }
    total = sum(col(name) for name in TYPE_COUNT_COLUMNS)
    q1, q3 = (
        percentile(total, quantile).over(Window.partitionBy("hour"))
        for quantile in (0.25, 0.75)
    )
    margin = _IQR_MULTIPLIER * (q3 - q1) + 1
    clipped_total = greatest(q1 - margin, least(total, q3 + margin))
    age_hours = (history.agg(F.max("period")).first()[0] or 0) - col("period")
    training_cols = {
        "usual": clipped_total,
        "recency": F.pow(lit(0.5), age_hours / HALF_LIFE_HOURS),
    }
    training_data = materialize(
        fill_missing_periods(history, HOUR)
        .withColumns(calendar_cols)
        .withColumns(training_cols)
    )

    def weighted_ratio(numerator: Column, denominator: Column) -> Column:
        return try_divide(
            F.sum(numerator * col("recency")), F.sum(denominator * col("recency"))
        )

    weighted_mean = weighted_ratio(col("usual"), lit(1))
    type_shares = [
        zeroifnull(weighted_ratio(col(name), total)).alias(name)
        for name in TYPE_COUNT_COLUMNS
    ]
    global_stats = training_data.agg(
        zeroifnull(weighted_mean).alias("level"), *type_shares
    ).first()
    # Smooth with one pseudo-observation at the global mean. It dominates weekdays with only old data (e.g. unset clocks).
    smoothed_level = (F.sum(col("usual") * col("recency")) + global_stats.level) / (
        F.sum("recency") + 1
    )
    weekday_levels = training_data.groupBy("weekday").agg(smoothed_level.alias("level"))
    hour_weights = training_data.groupBy("hour").agg(
        try_divide(weighted_mean, lit(global_stats.level)).alias("weight")
    )

    expected_total = coalesce("level", lit(global_stats.level)) * zeroifnull("weight")
    forecast = struct(
        *[
            (expected_total * global_stats[name]).alias(name)
            for name in TYPE_COUNT_COLUMNS
        ]
    )
    with_levels = periods.withColumns(calendar_cols).join(
        broadcast(weekday_levels), "weekday", "left"
    )
    return with_levels.join(broadcast(hour_weights), "hour", "left").select(
        "period", forecast.alias("forecast")
    )
