import datetime as dt
import gzip
import json
import os

from fareweek.plans import cli
from fareweek.sinks.tables import read_fare_table
from tests.helpers import line


def test_weekly_load_command(spark, scratch, capsys):
    feed = os.path.join(scratch, "feed", "part-00000.gz")
    os.makedirs(os.path.dirname(feed))
    with gzip.open(feed, "wb") as f:
        for w in list(range(1, 21)) + [5]:
            f.write(line(f0=str(7 * (w - 1) + 3)).encode() + b"\n")
        f.write(b"broken\n")
    target, quarantine = scratch + "/index", scratch + "/q"
    assert cli.main(["weekly-load", "--input", scratch + "/feed", "--target", target]) == 2
    assert not os.path.exists(target)
    capsys.readouterr()
    code = cli.main(["weekly-load", "--input", scratch + "/feed", "--root", scratch,
                     "--target", target, "--quarantine", quarantine])
    assert code == 0
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert report["weeks"] == [5] and report["rows_per_week"] == {"5": 2} and report["invalid_lines"] == 1
    code = cli.main(["history-load", "--input", scratch + "/feed", "--root", scratch, "--single-index", "--take", "3",
                     "--target", scratch + "/history", "--quarantine", scratch + "/q2"])
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert code == 0 and report["weeks"] == [18, 19, 20]
    code = cli.main(["history-load", "--input", scratch + "/feed", "--root", scratch, "--skip", "18",
                     "--target", scratch + "/older", "--quarantine", scratch + "/q3"])
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert code == 0 and report["weeks"] == [1, 2]


def printed(capsys, *arguments):
    assert cli.main(list(arguments)) == 0
    return json.loads(capsys.readouterr().out.strip().splitlines()[-1])


def write_feed(folder, name, weeks):
    os.makedirs(folder, exist_ok=True)
    with gzip.open(os.path.join(folder, name), "wb") as f:
        for w in weeks:
            f.write(line(f0=str(7 * (w - 1) + 3)).encode() + b"\n")


def test_repair_command_updates_failed_rows(spark, scratch, capsys):
    schema = "reply_id long, requested_at timestamp, url string, status int, body string, error string"
    url, at = "http://fx.example.test/convert?price=1284.0", dt.datetime(2026, 1, 1)
    spark.createDataFrame([(1, at, url, 500, "busy", None)], schema).write.parquet(scratch + "/first")
    spark.createDataFrame([(2, at, url, 200, '{"price": 3}', None)], schema).write.parquet(scratch + "/second")
    write_feed(scratch + "/feed", "a.gz", [1, 2])
    loaded = printed(capsys, "converted-load", "--input", scratch + "/feed", "--skip", "0", "--target", scratch + "/index",
                     "--replies", scratch + "/first", "--reply-store", scratch + "/store", "--progress", scratch + "/p", "--keep-current")
    assert loaded["failed_per_week"] == {"1": 1, "2": 1}
    repaired = printed(capsys, "repair", "--target", scratch + "/index", "--index", "flight_price-1", "flight_price-2",
                       "--replies", scratch + "/second")
    assert repaired == {"repaired": {"1": 1, "2": 1}, "still_failed": {"1": 0, "2": 0}}


def test_ingest_command_adds_later_files(spark, scratch, capsys):
    common = ["ingest", "--input", scratch + "/feed", "--root", scratch + "/feed", "--table", scratch + "/t",
              "--quarantine", scratch + "/q", "--file-weeks", scratch + "/w"]
    write_feed(scratch + "/feed", "a.gz", [1, 2])
    assert printed(capsys, *common) == {"table": scratch + "/t"}
    write_feed(scratch + "/feed", "b.gz", [2, 3])
    files = [("a.gz", dt.datetime(2026, 1, 1)), ("b.gz", dt.datetime(2026, 7, 1))]
    spark.createDataFrame(files, "file_name string, delivered_at timestamp").write.parquet(scratch + "/files")
    assert printed(capsys, *common, "--manifest", scratch + "/files", "--since", "2026-06-01")["weeks"] == [2, 3]
    assert read_fare_table(spark, scratch + "/t").count() == 4
