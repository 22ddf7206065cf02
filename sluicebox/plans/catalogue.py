"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sluicebox.plans import (
    audience,
    bronze,
    gold,
    health,
    journeys,
    medallion,
    merges,
    silver,
    streams,
    traffic,
    validation,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    bronze,
    validation,
    silver,
    merges,
    gold,
    medallion,
    streams,
    health,
    traffic,
    audience,
    journeys,
)

PLANS: dict[str, Plan] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB query that defines a plan's expected result, or None if it has none."""
    return getattr(inspect.getmodule(PLANS[name]), f"{name.upper()}_SQL", None)
