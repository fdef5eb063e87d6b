"""Compares a loaded fare table with the feed it came from, and reloads the weeks that differ."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareweek.operators.weeks import keep_weeks, row_hash
from fareweek.schema import SOURCE_COLUMNS, WEEK
from fareweek.session import stored
from fareweek.sinks.tables import REPLACE, read_fare_table, write_fare_table


def compare_weeks(fares: DataFrame, target: DataFrame) -> DataFrame:
    """Per week on either side: feed_rows, target_rows, missing_rows, surplus_rows and changed_rows.

    Rows match by week, file and line. Missing are feed lines without a row in the target, surplus are
    target rows beyond one per feed line, and changed are feed lines with a row that differs in any
    column; nulls are equal, and so are NaNs. Both sides are dealt out once, as hashes, and no key holds
    more rows than its line has copies.
    """
    key = [WEEK, *SOURCE_COLUMNS]
    sides = [side.select(*key, row_hash().alias("hash"), F.lit(n).alias("loaded")) for n, side in enumerate((fares, target))]
    lines = sides[0].union(sides[1]).groupBy(*key).agg(
        F.count_if(F.col("loaded") == 0).alias("fed"),
        F.count_if(F.col("loaded") == 1).alias("kept"),
        (F.min("hash") != F.max("hash")).alias("differs"),
    )
    return lines.groupBy(WEEK).agg(
        F.sum("fed").alias("feed_rows"),
        F.sum("kept").alias("target_rows"),
        F.sum(F.greatest(F.col("fed") - F.col("kept"), F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(F.col("kept") - F.col("fed"), F.lit(0))).alias("surplus_rows"),
        F.sum(F.when(F.col("differs") & (F.col("kept") > 0), F.col("fed")).otherwise(0)).alias("changed_rows"),
    )


def reconcile_weeks(fares: DataFrame, table_path: str) -> DataFrame:
    """``compare_weeks`` for the fare table at ``table_path``, whose differing weeks are then reloaded.

    Weeks without differences are not written. A week that the feed does not have is left empty.
    ``fares`` are read more than once, so pass stored ones. Returns the counts from before the reload.
    """
    spark = fares.sparkSession
    found = stored(compare_weeks(fares, read_fare_table(spark, table_path)), "week-differences")
    differing = found.where("missing_rows + surplus_rows + changed_rows > 0").select(WEEK, "feed_rows").collect()
    if weeks := [r[WEEK] for r in differing if r["feed_rows"]]:
        write_fare_table(keep_weeks(fares, weeks), table_path, REPLACE)
    for week in [r[WEEK] for r in differing if not r["feed_rows"]]:
        fares.limit(0).drop(WEEK).write.mode("overwrite").parquet(f"{table_path}/{WEEK}={week}")
    return found
