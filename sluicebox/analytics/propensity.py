"""Predict each user's probability of purchasing in the next week.

A logistic regression is trained on historical data only. Features are computed as of one week before the end of
the history, and the label is a purchase in that final week. Users are then scored as of the end of the history.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    exp,
    least,
    lit,
    log,
    log1p,
    unix_date,
    when,
)

from sluicebox.analytics.engagement import aggregate_daily_user_activity
from sluicebox.functions.predicates import has_user
from sluicebox.session import cached

DAYS_PER_WEEK = 7

# Recency and tenure add no signal beyond this many days. The cap also limits outliers caused by unset clocks.
_MAX_AGE_DAYS = 28

# Pseudo-counts that smooth the purchase share, preventing extreme values for users with few events.
_PRIOR_PURCHASES, _PRIOR_EVENTS = 0.5, 10

_REGULARIZATION = 0.02


def backtest_propensity(events: DataFrame) -> DataFrame:
    """Hold out the last seven days by event date and return `probability` and the outcome per previously seen user."""
    last_day = events.agg(unix_date(F.max("event_date"))).first()[0] or 0
    test_start = last_day - DAYS_PER_WEEK + 1
    daily_activity = aggregate_daily_user_activity(events.filter(has_user()))
    probability = _fit_propensity_model(
        _build_user_snapshot(daily_activity, test_start - DAYS_PER_WEEK)
    )
    return _build_user_snapshot(daily_activity, test_start).select(
        "user_id",
        col("purchases").alias("prior_purchases"),
        "purchased",
        probability.alias("probability"),
    )


def _build_user_snapshot(daily_activity: DataFrame, cutoff_day: int) -> DataFrame:
    """Aggregate user activity before epoch day `cutoff_day` and label users who purchase in the week starting then."""
    age_days = cutoff_day - unix_date("event_date")

    def if_before_cutoff(value: Column) -> Column:
        return when(age_days > 0, value)

    snapshot = (
        daily_activity.filter(age_days > -DAYS_PER_WEEK)
        .groupBy("user_id")
        .agg(
            F.sum(if_before_cutoff(col("event_count"))).alias("events"),
            F.sum(if_before_cutoff(col("click_count"))).alias("clicks"),
            F.sum(if_before_cutoff(col("purchase_count"))).alias("purchases"),
            F.sum(if_before_cutoff(F.pow(0.5, age_days / DAYS_PER_WEEK))).alias(
                "recent_days"
            ),
            least(F.min(if_before_cutoff(age_days)), lit(_MAX_AGE_DAYS)).alias(
                "days_absent"
            ),
            least(F.max(if_before_cutoff(age_days)), lit(_MAX_AGE_DAYS)).alias(
                "days_known"
            ),
            bool_or((age_days <= 0) & (col("purchase_count") > 0)).alias("purchased"),
        )
    )
    return snapshot.filter(col("events").isNotNull())


def _weekly_rate(count_col: str) -> Column:
    return DAYS_PER_WEEK * col(count_col) / (col("days_known") + DAYS_PER_WEEK)


def _feature_columns() -> list[Column]:
    return [
        log1p(_weekly_rate("purchases")),
        log1p(_weekly_rate("clicks")),
        log1p("recent_days"),
        log((col("purchases") + _PRIOR_PURCHASES) / (col("events") + _PRIOR_EVENTS)),
        log("days_absent"),
    ]


def _fit_propensity_model(snapshot: DataFrame) -> Column:
    """Fit the model and return the purchase probability as an expression over `_build_user_snapshot` columns."""
    labelled = snapshot.select(
        array_to_vector(array(*_feature_columns())).alias("features"),
        col("purchased").cast("double").alias("label"),
    )
    with cached(labelled) as training_data:
        if training_data.agg(avg("label")).first()[0] in (None, 0, 1):
            # The training set is empty or has one class, so fall back to a Poisson model of each user's purchase rate.
            return 1 - exp(-_weekly_rate("purchases"))
        model = LogisticRegression(regParam=_REGULARIZATION).fit(training_data)
    logit = model.intercept + sum(
        float(weight) * feature
        for weight, feature in zip(model.coefficients, _feature_columns())
    )
    return 1 / (1 + exp(-logit))
