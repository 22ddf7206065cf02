"""Reporting tables that are rebuilt from silver or bronze."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from sluicebox.analytics import engagement, journeys, traffic
from sluicebox.analytics.forecast import backtest_forecast
from sluicebox.analytics.propensity import backtest_propensity
from sluicebox.analytics.reach import purchase_reach
from sluicebox.analytics.segments import segment_users
from sluicebox.monitoring import audits, ingest, payloads
from sluicebox.operators.quality import check_schema
from sluicebox.sources.table import Table, open_table


@dataclass(frozen=True)
class Report:
    """A report definition: the transformation of a source layer and the output table's partition columns."""

    build: Callable[[DataFrame], DataFrame]
    partition_by: tuple[str, ...] = ()

    def write(self, source: DataFrame, path: str, format: str = "parquet") -> Table:
        """Build the report and overwrite the table at `path`."""
        report_df = self.build(source)
        table = open_table(path, report_df.schema, self.partition_by, format)
        table.overwrite(report_df)
        return table


SILVER_REPORTS = {
    "daily-counts": Report(traffic.daily_counts),
    "chart": Report(traffic.chart_series),
    "peaks": Report(traffic.busiest_windows),
    "anomalies": Report(traffic.hourly_anomalies),
    "forecast": Report(backtest_forecast),
    "kpis": Report(engagement.kpis),
    "top-users": Report(engagement.top_users),
    "active-users": Report(engagement.rolling_users),
    "user-sketches": Report(engagement.daily_user_sketches),
    "retention": Report(engagement.retention),
    "features": Report(engagement.daily_features, ("event_date",)),
    "segments": Report(segment_users),
    "propensity": Report(backtest_propensity),
    "funnel": Report(journeys.daily_funnel),
    "sessions": Report(journeys.sessions),
    "transitions": Report(journeys.transitions),
    "attribution": Report(journeys.attributed_purchases, ("event_date",)),
    "purchase-reach": Report(purchase_reach),
    "quality": Report(audits.doubtful_rows),
}

BRONZE_REPORTS = {
    "field-sets": Report(payloads.field_sets),
    "field-types": Report(payloads.field_types_by_day),
    "schema-check": Report(check_schema),
    "throughput": Report(ingest.throughput),
    "delays": Report(ingest.delay_quantiles),
    "hot-keys": Report(ingest.hot_keys),
    "repeated-ids": Report(audits.repeated_ids),
}
