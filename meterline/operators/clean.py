"""Validity rules for trips: the cleaning step and its quarantine.

A trip is valid when distance, fare and duration all reach their minimum;
a NULL in any of them makes it invalid. NaN compares above every number,
so a NaN distance passes, as in the original job. Minimums are inclusive
and in the column's own unit; optional maximums are available for callers
who want them, but the default cleaning has none.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.time import duration_seconds


@dataclass(frozen=True)
class Rule:
    """Minimum a column must reach; ``flag`` names the failure column."""

    flag: str
    column: str
    minimum: float

    def passes(self) -> Column:
        return F.col(self.column) >= F.lit(self.minimum)

    def fails(self) -> Column:
        return F.col(self.column).isNull() | (F.col(self.column) < F.lit(self.minimum))


# The cleaning rules: distance of at least 0.1, fare of at least 2 and a
# duration of at least one minute.
DEFAULT_RULES: tuple[Rule, ...] = (
    Rule("bad_distance", "trip_distance", 0.1),
    Rule("bad_fare", "fare_amount", 2.0),
    Rule("bad_duration", "duration_sec", 60),
)


def with_duration(trips: DataFrame, start: str = "pickup_datetime", end: str = "dropoff_datetime",
                  name: str = "duration_sec") -> DataFrame:
    """Append whole wall-clock seconds from pickup to drop-off."""
    return trips.withColumn(name, duration_seconds(start, end))


def valid_condition(rules: tuple[Rule, ...] = DEFAULT_RULES,
                    maximums: Mapping[str, float] | None = None) -> Column:
    cond = F.lit(True)
    for rule in rules:
        cond = cond & rule.passes()
    for column, bound in (maximums or {}).items():
        cond = cond & (F.col(column) <= F.lit(bound))
    return F.coalesce(cond, F.lit(False))


def keep_valid(trips: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES,
               maximums: Mapping[str, float] | None = None) -> DataFrame:
    """Rows that pass every rule. Expects ``duration_sec`` (see ``with_duration``).

    Written as plain comparisons so the distance and fare bounds reach the
    Parquet scans as pushed filters.
    """
    cond = None
    for rule in rules:
        cond = rule.passes() if cond is None else cond & rule.passes()
    for column, bound in (maximums or {}).items():
        cond = cond & (F.col(column) <= F.lit(bound))
    return trips.where(cond)


def with_rule_flags(trips: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """Append one boolean failure flag per rule (never NULL)."""
    return trips.withColumns({rule.flag: rule.fails() for rule in rules})


def any_failure(rules: tuple[Rule, ...] = DEFAULT_RULES) -> Column:
    cond = F.lit(False)
    for rule in rules:
        cond = cond | F.col(rule.flag)
    return cond


def rejected(trips: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """Rows that fail at least one rule, with a flag per rule."""
    return with_rule_flags(trips, rules).where(any_failure(rules))
