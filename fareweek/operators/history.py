"""The feed over time: how late lines come, which observations come again, which fares are unusually low."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareweek.functions.fields import observation_week
from fareweek.operators.lookup import look_up
from fareweek.operators.reports import weeks_per_file
from fareweek.schema import FEED_FIELDS, SOURCE_COLUMNS, WEEK
from fareweek.session import stored

#: Days from 1970-01-01 to the day before 2000-01-01, which is day 1 in the feed.
DAY_ZERO = 10956
#: What makes the prices of two fares comparable.
ROUTE = ["trip_origin_airport_id", "trip_destination_airport_id", "is_trip_one_way", "searched_cabin_class"]


def week_completeness(fares: DataFrame, files: DataFrame) -> DataFrame:
    """How much of each observation week had been delivered after each number of weeks.

    A loader skips the latest weeks because they are incomplete; ``share_so_far`` shows how many it
    must skip. Only lines of files in the manifest count. Lines are counted by file and week before
    anything else, so what is summed up here has a few rows per file.
    """
    day = F.expr("unix_seconds(delivered_at) div 86400") - DAY_ZERO
    late = (observation_week(day) - F.col(WEEK)).cast("int")
    counts = weeks_per_file(fares, files).where(F.col("delivered_at").isNotNull())
    counts = counts.groupBy(WEEK, late.alias("weeks_late")).agg(F.sum("rows").alias("rows"))
    week = Window.partitionBy(WEEK)
    so_far = F.sum("rows").over(week.orderBy("weeks_late"))
    return counts.select("*", so_far.alias("rows_so_far"), (so_far / F.sum("rows").over(week)).alias("share_so_far"))


def resent_observations(fares: DataFrame, files: DataFrame) -> DataFrame:
    """Lines whose observation had been delivered before, with the line that delivered it first.

    Two lines hold the same observation when all their decoded feed fields are equal, however they are
    spelled. Files count in order of delivery, then of name. An observation may come again any number of
    times: only its first line is looked for, and its lines are never gathered.
    """
    fields = [(F.col(name) + 0.0).alias(name) if kind == "double" else name for name, kind in FEED_FIELDS]  # -0.0 is 0.0
    known = fares.select(*SOURCE_COLUMNS, F.unhex(F.md5(F.to_json(F.struct(*fields)))).alias("observation"))
    line = F.struct("delivered_at", *SOURCE_COLUMNS).alias("line")
    lines = stored(known.join(files.select("file_name", "delivered_at"), "file_name").select("observation", line), "observations")
    firsts = lines.groupBy("observation").agg(F.min("line").alias("first"), F.count(F.lit(1)).alias("n"))
    firsts = stored(firsts.where("n > 1").drop("n"), "first-lines")
    return look_up(lines, firsts, "observation").where("line > first").select(
        "line.file_name", "line.line_no", F.col("first.file_name").alias("first_file_name"), F.col("first.line_no").alias("first_line_no")
    )


def bargain_fares(fares: DataFrame, weeks: int = 26, at_most: float = 0.5, min_lines: int = 5) -> DataFrame:
    """Fares that cost at most ``at_most`` times what their route usually cost in the ``weeks`` before.

    The usual price is the exact median of all comparable lines of those weeks (see ``ROUTE``), given at
    least ``min_lines``. Prices that are no finite number are left out. Lines are first counted by route,
    week and price, so medians are made from different prices and not from lines.
    """
    price = F.col("trip_price_avg")
    rows = fares.where(~F.isnan(price) & (F.abs(price) != float("inf"))).select(*SOURCE_COLUMNS, *ROUTE, WEEK, price)
    rows = stored(rows, "route-prices")
    counts = rows.groupBy(*ROUTE, WEEK, "trip_price_avg").agg(F.count(F.lit(1)).alias("n"))
    present = rows.groupBy(*ROUTE).agg(F.collect_set(WEEK).alias("weeks"))  # bounded by the calendar
    later = F.filter("weeks", lambda week: (week > F.col(WEEK)) & (week <= F.col(WEEK) + weeks))
    before = counts.join(present, ROUTE).select(*ROUTE, F.explode(later).alias(WEEK), "trip_price_avg", "n")
    usual = before.groupBy(*ROUTE, WEEK).agg(
        F.expr("percentile(trip_price_avg, 0.5, n)").alias("usual_price"), F.sum("n").alias("compared_lines")
    )
    usual = stored(usual.where(F.col("compared_lines") >= min_lines), "usual-prices")
    return look_up(rows, usual, [*ROUTE, WEEK]).where(price <= F.col("usual_price") * at_most).select(
        *SOURCE_COLUMNS, WEEK, "trip_price_avg", "usual_price", "compared_lines"
    )
