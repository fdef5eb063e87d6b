import json

import pytest

from pyspark.sql import functions as F
from fareweek.sinks.tables import APPEND, REPLACE, read_partitioned, write_partitioned
from pyspark.sql import types as T


def _docs(spark, n, size):
    return spark.range(n).select(
        F.lit("idx").alias("index"), F.col("id").cast("string").alias("doc_id"),
        F.to_json(F.struct(F.repeat(F.lit("x"), size).alias("pad"))).alias("document"),
    ).coalesce(1)


def test_replace_swaps_only_touched_partitions(spark, scratch):
    schema = T.StructType([T.StructField("v", T.IntegerType()), T.StructField("week", T.IntegerType())])
    path = scratch + "/t"
    write_partitioned(spark.createDataFrame([(1, 1), (2, 2)], schema), path, "week", APPEND)
    write_partitioned(spark.createDataFrame([(3, 2)], schema), path, "week", REPLACE)
    got = sorted(tuple(r) for r in read_partitioned(spark, path, schema).collect())
    assert got == [(1, 1), (3, 2)]
