"""Week-partitioned Parquet tables: the typed fare table, the quarantine and the index store.

Writes are clustered with the ``rebalance`` hint on the partition column, so each week (or
index) is written by few tasks into few files, while AQE splits a week that is too large for
one task. ``replace`` writes use dynamic partition overwrite: only the partitions present in
the written data are swapped in and all other partitions stay as they were. A write that fails
before its commit leaves the target as before. The commit replaces one partition after another, so
a job killed just then must run again; jobs rebuild partitions from their sources for that reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fareweek.schema import FARE_COLUMNS, QUARANTINE_COLUMNS, SOURCE_COLUMNS, WEEK, fare_schema

APPEND = "append"
REPLACE = "replace"


def write_partitioned(df: DataFrame, path: str, partition_by: str, mode: str = APPEND) -> None:
    """Append to, or replace the touched partitions of, a Parquet table partitioned by one column."""
    writer = df.hint("rebalance", partition_by).write.format("parquet").partitionBy(partition_by)
    if mode == REPLACE:
        writer = writer.option("partitionOverwriteMode", "dynamic").mode("overwrite")
    elif mode == APPEND:
        writer = writer.mode("append")
    else:
        raise ValueError(f"unknown write mode {mode!r}")
    writer.save(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table with an explicit schema; a target never written reads as empty."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def typed_table_schema() -> T.StructType:
    """file_name, line_no and the 31 fare columns (``observation_week`` is the partition)."""
    fields = [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
    return T.StructType(fields + list(fare_schema().fields))


def quarantine_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("value", T.StringType()),
            T.StructField("field_count", T.IntegerType()),
            T.StructField("error_field", T.IntegerType()),
        ]
    )


def write_fare_table(fares: DataFrame, path: str, mode: str = APPEND) -> None:
    """Write decoded fares (file_name, line_no, 31 columns) partitioned by observation week."""
    write_partitioned(fares.select(*SOURCE_COLUMNS, *FARE_COLUMNS), path, WEEK, mode)


def read_fare_table(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, typed_table_schema()).select(*SOURCE_COLUMNS, *FARE_COLUMNS)


def write_quarantine(malformed: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write invalid lines with their field count and first broken field.

    The quarantine is rewritten by default, so a rerun holds each invalid line once.
    """
    malformed.select(*QUARANTINE_COLUMNS).write.format("parquet").mode(mode).save(path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    if not _exists(spark, path):
        return spark.createDataFrame([], quarantine_schema())
    return spark.read.schema(quarantine_schema()).parquet(path)
