"""Feed health and delivery reports: validation per file, breakage per field, weeks per file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareweek.schema import WEEK


def validation_report(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """Per delivered file: lines, valid_lines and invalid_lines (zeros for a file without lines).

    Counts are pre-aggregated per file before the join with the manifest, so the join moves one
    row per file, not one per line.
    """
    counts = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("is_valid")).alias("valid_lines"),
    )
    joined = files.select("file_name", "delivered_at").join(counts, "file_name", "left")
    lines = F.coalesce(F.col("lines"), F.lit(0)).cast("long")
    valid = F.coalesce(F.col("valid_lines"), F.lit(0)).cast("long")
    return joined.select(
        "file_name",
        "delivered_at",
        lines.alias("lines"),
        valid.alias("valid_lines"),
        (lines - valid).alias("invalid_lines"),
    )


def malformed_by_field(malformed: DataFrame) -> DataFrame:
    """Invalid lines per first broken field position (null: fewer than 29 fields), with files."""
    return malformed.groupBy("error_field").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("file_name").alias("files"),
    )


def weeks_per_file(fares: DataFrame, files: DataFrame) -> DataFrame:
    """Which weeks each file contributes to, with its row count and delivery time."""
    counts = fares.groupBy("file_name", WEEK).agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(files.select("file_name", "delivered_at"), "file_name", "left").select(
        "file_name", "delivered_at", WEEK, "rows"
    )


def weeks_changed_since(fares: DataFrame, files: DataFrame, since) -> DataFrame:
    """Weeks with valid lines in files delivered strictly after ``since``.

    The manifest is filtered first, so only new files' lines survive the join; the per-file
    counts are pre-aggregated before it.
    """
    new_files = files.where(F.col("delivered_at") > F.lit(since)).select("file_name", "delivered_at")
    counts = fares.groupBy("file_name", WEEK).agg(F.count(F.lit(1)).alias("rows"))
    return (
        counts.join(new_files, "file_name")
        .groupBy(WEEK)
        .agg(F.sum("rows").cast("long").alias("new_rows"), F.min("delivered_at").alias("first_delivered_at"))
    )


def route_price_history(fares: DataFrame) -> DataFrame:
    """Prices per route, trip type, cabin class and week, from the lowest to the highest seen.

    The average weighs each line by its ``aggregation_count``; lines that stand for no observation
    are left out. A price that is no finite number is left out of its own figure only.
    """

    def finite(name: str) -> Column:
        return F.when(~F.isnan(name) & (F.abs(name) != float("inf")), F.col(name))

    average, count = finite("trip_price_avg"), F.col("aggregation_count")
    return (
        fares.where(count >= 1)
        .groupBy("trip_origin_airport_id", "trip_destination_airport_id", "is_trip_one_way", "searched_cabin_class", WEEK)
        .agg(
            F.sum(count.cast("long")).alias("observations"),
            F.min(finite("trip_price_min")).alias("price_min"),
            F.max(finite("trip_price_max")).alias("price_max"),
            (F.sum(average * count) / F.sum(F.when(average.isNotNull(), count))).alias("price_avg"),
        )
    )
