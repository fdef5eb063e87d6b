import datetime as dt
import gzip
import os

import pytest

from fareweek.operators.enrich import second_calls
from fareweek.plans import jobs
from fareweek.plans.catalog import StoppingStore
from fareweek.sinks.tables import REPLACE, read_fare_table, read_quarantine
from tests.helpers import line, lines_df


def _feed(spark, weeks, bad=False):
    values = [line(f0=str(7 * (w - 1) + 3)) for w in weeks]
    if bad:
        values.append("broken")
    return lines_df(spark, values)


def test_converted_load_resumes_after_stop(spark, scratch):
    replies = spark.createDataFrame(
        [(1, dt.datetime(2026, 1, 1), "http://fx.example.test/convert?price=1284.0", 200, '{"price": 1000.5}', None)],
        "reply_id long, requested_at timestamp, url string, status int, body string, error string",
    )
    store = jobs.converted_store(scratch + "/index")
    args = dict(on_error=jobs.QUARANTINE, quarantine_path=scratch + "/q", progress_path=scratch + "/p")
    feed = _feed(spark, range(1, 21))
    with pytest.raises(InterruptedError):
        jobs.converted_weekly_load(feed, replies, StoppingStore(store.path, store.side_columns), **args)
    second = jobs.converted_weekly_load(feed, replies, store, **args)
    assert second.skipped_weeks == [4] and list(second.converted_per_week) == [5]
    rows = jobs.read_loaded(spark, store, second.indexes).collect()
    assert len(rows) == 2 and all(r["trip_price_avg_2"] == 1000.5 and r["conversion_ok"] for r in rows)


def test_finished_week_with_new_lines_is_loaded_again(spark, scratch):
    replies = spark.createDataFrame([], "reply_id long, requested_at timestamp, url string, status int, body string, error string")
    store = jobs.converted_store(scratch + "/index")
    for weeks, loaded in ((range(1, 21), [4, 5]), ([*range(1, 21), 5], [5])):
        report = jobs.converted_weekly_load(_feed(spark, weeks), replies, store, progress_path=scratch + "/p")
        assert list(report.converted_per_week) == loaded
    assert jobs.read_loaded(spark, store, ["%s-5" % jobs.CONVERTED_PREFIX]).count() == 2


def test_incremental_ingest_rebuilds_only_touched_weeks(spark, scratch):
    old = [("old.gz", i + 1, line(f0=str(7 * (w - 1) + 3))) for i, w in enumerate([1, 2, 3])]
    new = [("new.gz", 1, line(f0=str(7 * (2 - 1) + 3))), ("new.gz", 2, "junk")]
    lines = spark.createDataFrame(old + new, "file_name string, line_no int, value string")
    files = spark.createDataFrame(
        [("old.gz", dt.datetime(2026, 1, 1)), ("new.gz", dt.datetime(2026, 7, 1))],
        "file_name string, delivered_at timestamp",
    )
    since = dt.datetime(2026, 6, 1)
    table, q, index = scratch + "/t", scratch + "/q", scratch + "/i"
    jobs.initial_ingest(lines, files, table, q, since, index)
    untouched = sorted(os.listdir(os.path.join(table, "observation_week=1")))
    for _ in range(2):
        assert jobs.incremental_ingest(lines, files, table, q, since, index) == [2]
        # Stands for a run that is stopped while it swaps the partition: the next one recovers it.
        spark.createDataFrame([], read_fare_table(spark, table).drop("observation_week").schema).write.mode("overwrite").parquet(table + "/observation_week=2")
    assert jobs.incremental_ingest(lines, files, table, q, since, index) == [2]
    assert read_quarantine(spark, q).count() == 1 and spark.read.parquet(index).count() == 4
    assert sorted(os.listdir(os.path.join(table, "observation_week=1"))) == untouched
    got = sorted((r["file_name"], r["observation_week"]) for r in read_fare_table(spark, table).collect())
    assert got == [("new.gz", 2), ("old.gz", 1), ("old.gz", 2), ("old.gz", 3)]


def test_incremental_ingest_decodes_only_files_with_a_touched_week(spark, scratch, monkeypatch):
    def rows(name, weeks):
        return [(name, i, line(f0=str(7 * (w - 1) + 3))) for i, w in enumerate(weeks, 1)]

    old, new = rows("a", [1, 1]) + rows("b", [1, 2]) + rows("c", [3]), rows("d", [2])
    files = spark.createDataFrame([(n, dt.datetime(2026, 7 if n == "d" else 1, 1)) for n in "abcd"], "file_name string, delivered_at timestamp")
    schema, since = "file_name string, line_no int, value string", dt.datetime(2026, 6, 1)
    paths = dict(table_path=scratch + "/t", quarantine_path=scratch + "/q", since=since, index_path=scratch + "/i")
    jobs.initial_ingest(spark.createDataFrame(old, schema), files, **paths)
    decoded, stage = [], jobs.stage_lines

    def noted(lines):
        decoded.extend(r["file_name"] for r in lines.select("file_name").distinct().collect())
        return stage(lines)

    monkeypatch.setattr(jobs, "stage_lines", noted)
    assert jobs.incremental_ingest(spark.createDataFrame(old + new, schema), files, **paths) == [2]
    assert sorted(decoded) == ["b", "d"]
    got = sorted((r["file_name"], r["observation_week"]) for r in read_fare_table(spark, scratch + "/t").collect())
    assert got == [("a", 1), ("a", 1), ("b", 1), ("b", 2), ("c", 3), ("d", 2)]


def _deliver(landing, name, values):
    path = os.path.join(landing, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wb") as f:
        for v in values:
            f.write(v.encode() + b"\n")


def test_repair_updates_only_failed_rows_that_were_called_again(spark, scratch):
    url = "http://fx.example.test/convert?price="
    calls = [
        (1, 1, "1284.0", None), (2, 2, "1284.0", '{"price": 7}'), (3, 3, "1284.0", '{"price": 8}'),
        (4, 1, "50.0", '{"price": 5}'), (5, 2, "50.0", '{"price": 6}'),
        (6, 1, "60.0", "oops"), (7, 1, "70.0", "oops"), (8, 2, "70.0", "[]"),
    ]
    replies = spark.createDataFrame(
        [(i, dt.datetime(2026, 1, day), url + price, 200 if body else None, body, None if body else "read timed out")
         for i, day, price, body in calls],
        "reply_id long, requested_at timestamp, url string, status int, body string, error string",
    )
    store = jobs.converted_store(scratch + "/index")
    feed = lines_df(spark, [line(f13=price) for price in ("1284.0", "50.0", "60.0", "70.0", "1284.0")])
    report = jobs.converted_weekly_load(feed, replies, store, skip=0)
    totals = jobs.repair_failed_conversions(spark, store, second_calls(replies), report.indexes).first()
    rows = {r["line_no"]: (r["trip_price_avg_2"], r["conversion_error"]) for r in jobs.read_loaded(spark, store, report.indexes).collect()}
    assert rows == {1: (7.0, None), 2: (5.0, None), 3: (-1.0, "body"), 4: (-1.0, "body"), 5: (7.0, None)}
    assert (totals["repaired"], totals["still_failed"]) == (2, 2)
