import os

from pyspark.sql import functions as F

from fareweek.operators.decode import decode_fares
from fareweek.plans.reconcile import reconcile_weeks
from fareweek.session import stored
from fareweek.sinks.tables import read_fare_table, write_fare_table
from tests.helpers import line, lines_df

FOUND = ["observation_week", "feed_rows", "target_rows", "missing_rows", "surplus_rows", "changed_rows"]


def test_differing_weeks_are_counted_and_reloaded(spark, scratch):
    """Week 2 lacks a line, has one twice and one changed; week 9 is in the table alone."""
    weeks = [1, 1, 2, 2, 2, 2, 3]
    fares = stored(decode_fares(lines_df(spark, [line(f0=str(7 * (w - 1) + 3), f20="", f21="4") for w in weeks])), "fares")
    n = F.col("line_no")
    # Swapped values of two columns, one of them null, keep the same values in the row.
    swapped = fares.where(n == 5).withColumns({"out_flight_sector_2_flight_code_id": F.lit(4), "out_flight_sector_3_flight_code_id": F.lit(None).cast("int")})
    alone = fares.where(n == 1).withColumn("observation_week", F.lit(9))
    damaged = fares.where(~n.isin(3, 5)).union(fares.where(n == 4)).union(swapped.select(*fares.columns)).union(alone.select(*fares.columns))
    write_fare_table(damaged, scratch + "/t")
    untouched = sorted(os.listdir(scratch + "/t/observation_week=1"))
    got = reconcile_weeks(fares, scratch + "/t").orderBy("observation_week")
    assert got.columns == FOUND
    assert list(map(tuple, got.collect())) == [(1, 2, 2, 0, 0, 0), (2, 4, 4, 1, 1, 1), (3, 1, 1, 0, 0, 0), (9, 0, 1, 0, 1, 0)]
    assert sorted(os.listdir(scratch + "/t/observation_week=1")) == untouched
    assert sorted(map(str, read_fare_table(spark, scratch + "/t").collect())) == sorted(map(str, fares.collect()))
    again = reconcile_weeks(fares, scratch + "/t").collect()
    assert len(again) == 3 and all(r["missing_rows"] == r["surplus_rows"] == r["changed_rows"] == 0 for r in again)
