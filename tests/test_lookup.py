from collections import Counter
from statistics import median

from pyspark.sql import functions as F

from fareweek.operators.enrich import convert_prices
from fareweek.operators.lookup import look_up
from fareweek.session import stored


def rows_per_task(df):
    return [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]


def test_a_price_of_most_fares_fills_no_task(spark):
    """Four of five fares share one price; joins are not allowed to broadcast by themselves."""
    price = F.when(F.col("id") % 5 > 0, 99.5).otherwise(F.col("id") / 5 + 100)
    fares = spark.range(100_000).select(F.lit("a.gz").alias("file_name"), F.col("id").cast("int").alias("line_no"), price.alias("trip_price_avg"))
    fares = stored(fares.repartition(8), "fares")
    url = F.concat(F.lit("http://fx.example.test/convert?price="), (F.col("id") / 2).cast("string"))
    replies = spark.range(8000).select(
        F.col("id").alias("reply_id"), F.current_timestamp().alias("requested_at"), url.alias("url"), F.lit(200).alias("status"),
        F.concat(F.lit('{"price": '), F.col("id").cast("string"), F.lit("}")).alias("body"), F.lit(None).cast("string").alias("error"),
    )
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        converted = convert_prices(fares, replies)
        popular = F.col("trip_price_avg") == 99.5
        for part in (converted.where(popular), converted.where(~popular)):
            counts = rows_per_task(part)
            assert max(counts) <= 2 * median(counts)
        got = converted.select("conversion_ok", "trip_price_avg_2", "trip_price_avg").collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(got) == 100_000
    assert all(r[1] == (2 * r[2] if 2 * r[2] == int(2 * r[2]) < 8000 else -1.0) for r in got)


def test_each_row_gets_the_answer_of_its_key_once(spark):
    rows = [(i, k, j) for i, (k, j) in enumerate([("a", 1), ("a", 1), ("a", 2), ("b", 1), ("c", None), (None, 1), ("d", 4), ("b", 1)])]
    answers = spark.createDataFrame([("a", 1, "x"), ("b", 1, None), ("d", 4, "y"), ("e", 1, "z")], "k string, j int, answer string")
    table = spark.createDataFrame(rows, "i int, k string, j int")
    want = Counter((i, k, j, {("a", 1): "x", ("d", 4): "y"}.get((k, j))) for i, k, j in rows)
    for popular in (1, 3, 100):
        got = look_up(table, answers, ["k", "j"], popular)
        assert got.columns == ["i", "k", "j", "answer"] and Counter(map(tuple, got.collect())) == want
