"""Global running totals over a table written in parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_global_offset(table: DataFrame, part: str, amount: str, before: str) -> DataFrame:
    """Replace ``before``, a row's running total within its part, by the total over all parts.

    The second of two passes: parts are summed, their totals are added up in order of ``part``,
    and each row adds its part's base. The bases are one row per part, so they are broadcast.
    """
    totals = table.groupBy(part).agg(F.sum(amount).alias("_total"))
    in_order = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(part, F.coalesce(F.sum("_total").over(in_order), F.lit(0)).alias("_base"))
    return (
        table.join(F.broadcast(bases), part)
        .withColumn(before, F.col("_base") + F.col(before))
        .drop("_base")
    )
