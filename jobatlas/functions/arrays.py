"""Helpers for building array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.get(F.transform(F.array(value), lambda bound_value: body(bound_value)), 0)


def places(count: Column) -> Column:
    """Return the integers 1 to ``count``, or an empty array if ``count`` < 1, where ``sequence`` would count down."""
    return F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array())


def map_sliding_windows(
    values: Column, length: Column | int, func: Callable[[Column], Column] = lambda x: x
) -> Column:
    """Apply ``func`` to each sliding window of ``length`` consecutive elements."""
    return F.transform(
        places(F.size(values) - length + 1),
        lambda start: func(F.slice(values, start, length)),
    )


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)
