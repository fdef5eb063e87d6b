"""Observation weeks: counting, listing, ordering, choosing and keeping weeks.

The distinct weeks of a feed are bounded by the calendar span it covers (52 a year), not by its
row count, so the tables here are small once the partial aggregates have run: the global sort
over distinct weeks and the broadcast of a selection of ``take`` weeks have a proven size bound.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareweek.schema import FARE_COLUMNS, SOURCE_COLUMNS, WEEK

DEFAULT_SKIP = 15


def rows_per_week(fares: DataFrame) -> DataFrame:
    """observation_week, rows: decoded fares counted per week (map-side partial counts)."""
    return fares.groupBy(WEEK).agg(F.count(F.lit(1)).alias("rows"))


def distinct_weeks(fares: DataFrame) -> DataFrame:
    return fares.select(WEEK).distinct()


def week_count(fares: DataFrame) -> DataFrame:
    """Exact number of distinct weeks, one row."""
    return distinct_weeks(fares).agg(F.count(F.lit(1)).alias("week_count"))


def row_count(fares: DataFrame) -> DataFrame:
    return fares.agg(F.count(F.lit(1)).alias("row_count"))


def sorted_weeks(fares: DataFrame) -> DataFrame:
    """Distinct weeks ascending with their 1-based position among the weeks present."""
    order = Window.orderBy(WEEK)
    return distinct_weeks(fares).select(WEEK, F.row_number().over(order).cast("int").alias("position"))


def select_weeks(fares: DataFrame, skip: int = DEFAULT_SKIP, take: int = 1) -> DataFrame:
    """Skip the ``skip`` latest weeks present and keep the ``take`` latest of the rest.

    Selection is by position among the weeks present, not by calendar distance. A top-k with an
    offset over the distinct weeks, so at most ``take`` rows come out.
    """
    if skip < 0 or take < 0:
        raise ValueError("skip and take must not be negative")
    return distinct_weeks(fares).orderBy(F.col(WEEK).desc()).offset(skip).limit(take)


def keep_weeks(fares: DataFrame, weeks: DataFrame | list[int]) -> DataFrame:
    """Fares whose week is among ``weeks``: an ``isin`` for a driver-side list (which also prunes
    week partitions of a partitioned table), else a broadcast semi join against the small
    selection."""
    if isinstance(weeks, list):
        return fares.where(F.col(WEEK).isin(weeks))
    return fares.join(F.broadcast(weeks.select(WEEK)), WEEK, "left_semi")


def filter_week(fares: DataFrame, week: int) -> DataFrame:
    return fares.where(F.col(WEEK) == F.lit(week))


@dataclass(frozen=True)
class WeekProfile:
    """One aggregate pass over a parsed feed: valid rows per week and the invalid line count."""

    rows: dict[int, int]
    invalid_lines: int

    @property
    def weeks(self) -> list[int]:
        return sorted(self.rows)

    @property
    def row_count(self) -> int:
        return sum(self.rows.values())

    def select(self, skip: int = DEFAULT_SKIP, take: int = 1) -> list[int]:
        """The same choice as ``select_weeks``, over the profile's sorted week list."""
        if skip < 0 or take < 0:
            raise ValueError("skip and take must not be negative")
        kept = self.weeks[: max(len(self.rows) - skip, 0)]
        return kept[max(len(kept) - take, 0):] if take else []


def week_profile(parsed: DataFrame) -> WeekProfile:
    """Count valid rows per week and invalid lines in one pass over ``parse_lines`` output.

    Every line is parsed, so a broken line anywhere fails validation even when its week would
    not be loaded. The collected result has one row per week plus one, bounded by the calendar.
    """
    key = F.when(F.col("is_valid"), F.col(WEEK))
    counted = (
        parsed.groupBy(key.alias(WEEK), F.col("is_valid"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .collect()
    )
    rows = {r[WEEK]: r["rows"] for r in counted if r["is_valid"]}
    invalid = sum(r["rows"] for r in counted if not r["is_valid"])
    return WeekProfile(rows=rows, invalid_lines=invalid)


def row_hash() -> Column:
    """A 64-bit hash of a fare: its source line and all its columns."""
    columns = [*SOURCE_COLUMNS, *FARE_COLUMNS]
    # Hashes skip nulls, so which columns are null is hashed too.
    return F.xxhash64(*columns, F.concat(*[F.isnull(c).cast("int").cast("string") for c in columns]))


def week_digests(fares: DataFrame, weeks: list[int]) -> dict[int, str]:
    """For each of ``weeks``, a digest of its rows that does not depend on their order.

    It changes when a row comes, goes or differs in any column, and when a repeated row is repeated
    more or less often.
    """
    total = F.sum(row_hash().cast("decimal(20,0)"))
    sums = keep_weeks(fares, weeks).groupBy(WEEK).agg(F.count(F.lit(1)).alias("rows"), total.alias("sum"))
    return {r[WEEK]: f"{r['rows']}:{r['sum']}" for r in sums.collect()}
