"""The feed's tables: raw lines, the delivery manifest and the price-service call log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

FARE_LINES = "fare_lines"
FEED_FILES = "feed_files"
PRICE_REPLIES = "price_replies"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread an input read by fewer tasks than the session can run at once.

    A single large row group or gzip file is read by one task; decoding it would then run on one
    core. Below the default parallelism the rows are redistributed round-robin (a deterministic
    repartition, safe under task retries); a large input already has enough splits and is left
    as it is, without a shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def fare_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw feed lines: file_name, line_no, value (spread over the session's parallelism)."""
    return spread(read_table(spark, folder, FARE_LINES).select("file_name", "line_no", "value"))


def feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered files: file_name, delivered_at, producer."""
    return read_table(spark, folder, FEED_FILES)


def price_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Calls to the price service: reply_id, requested_at, url, status, body, error, elapsed_ms."""
    return read_table(spark, folder, PRICE_REPLIES)
