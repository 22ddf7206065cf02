"""Helpers for predicates and conditional counts."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, lit

from sluicebox.model import KNOWN_TYPES

TYPE_COUNT_COLUMNS = tuple(f"{event_type}_count" for event_type in KNOWN_TYPES)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(operator.or_, conditions, lit(False))


def has_user() -> Column:
    """Check whether an event has a non-null `user_id`."""
    return col("user_id").isNotNull()


def is_type(event_type: str) -> Column:
    """Check whether an event's type exactly matches `event_type`."""
    return col("event_type") == event_type


def type_count_aggregates() -> list[Column]:
    """Return one count aggregate per known event type, named as in `TYPE_COUNT_COLUMNS`."""
    return [
        count_if(is_type(event_type)).alias(name)
        for event_type, name in zip(KNOWN_TYPES, TYPE_COUNT_COLUMNS)
    ]
