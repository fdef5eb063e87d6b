"""Command-line entry points for the loads.

    python -m fareweek.plans.cli weekly-load --input FEED... (--target DIR | --search URL)
        [--skip 15 --take 1 --prefix flight2 --quarantine DIR --replace]
    python -m fareweek.plans.cli converted-load --input FEED... (--target DIR | --search URL)
        (--replies TABLE | --service URL) [--skip 15 --take 2 --prefix flight_price
        --quarantine DIR --progress DIR --max-retries 0 --open-requests 8]
        [--reply-store DIR --keep-current]
    python -m fareweek.plans.cli history-load --input FEED... (--target DIR | --search URL)
        [--prefix flight --single-index --quarantine DIR --replace] [--skip N --take N]
    python -m fareweek.plans.cli repair --target DIR (--replies TABLE | --service URL) --index NAME...
        [--max-retries 0 --open-requests 8]
    python -m fareweek.plans.cli ingest --input FEED... --table DIR --quarantine DIR
        [--file-weeks DIR [--manifest TABLE --since TIME]]

Inputs are gzip feed files or folders; ``--root`` names the folder file names are taken relative
to. ``--search`` sends documents to a search cluster in bulk requests, ``--service`` asks the live
price service. The loads print the weeks loaded and their row counts (and converted/failed totals)
as JSON.

A converted load that runs on a schedule takes ``--progress``, ``--keep-current`` and ``--reply-store``:
it then also updates weeks loaded before and asks for no price twice. ``repair`` looks up the failed
rows of loaded indexes once more. ``ingest`` with ``--since`` (ISO 8601, UTC unless it says otherwise)
adds the files that the manifest says were delivered later, given the ``--file-weeks`` of earlier runs.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from pyspark.sql import DataFrame, SparkSession

from fareweek.functions.prices import DEFAULT_SERVICE_URL
from fareweek.operators.enrich import url_calls, with_urls
from fareweek.operators.service import HttpGet, call_service
from fareweek.operators.stored_replies import ReplyStore
from fareweek.plans import jobs
from fareweek.schema import WEEK
from fareweek.session import stored
from fareweek.sinks.bulk import HttpTransport, SearchCluster
from fareweek.sinks.index_store import IndexStore
from fareweek.sinks.tables import APPEND, REPLACE
from fareweek.sources.feed import read_feed

# Of each load: weeks skipped and taken (none for the whole history) and the index prefix.
LOADS = {"weekly-load": (15, 1, "flight2"), "converted-load": (15, 2, "flight_price"), "history-load": (None, None, "flight")}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fareweek")
    sub = parser.add_subparsers(dest="command", required=True)
    repair = sub.add_parser("repair")
    repair.add_argument("--target", required=True)
    repair.add_argument("--index", nargs="+", required=True)
    _price_arguments(repair)
    for name in (*LOADS, "ingest"):
        p = sub.add_parser(name)
        p.add_argument("--input", nargs="+", required=True)
        p.add_argument("--root")
        p.add_argument("--partitions", type=int)
        p.add_argument("--quarantine")
        if name == "ingest":
            p.add_argument("--table", required=True)
            p.add_argument("--file-weeks")
            p.add_argument("--manifest")
            p.add_argument("--since", type=dt.datetime.fromisoformat)
            continue
        to = p.add_mutually_exclusive_group(required=True)
        to.add_argument("--target")
        to.add_argument("--search")
        skip, take, prefix = LOADS[name]
        p.add_argument("--skip", type=int, default=skip)
        p.add_argument("--take", type=int, default=take)
        p.add_argument("--prefix", default=prefix)
        if name != "converted-load":
            p.add_argument("--replace", action="store_true")
        if name == "history-load":
            p.add_argument("--single-index", action="store_true")
        if name == "converted-load":
            _price_arguments(p)
            p.add_argument("--progress")
            p.add_argument("--reply-store")
            p.add_argument("--keep-current", action="store_true")
    return parser


def _price_arguments(parser: argparse.ArgumentParser) -> None:
    prices = parser.add_mutually_exclusive_group(required=True)
    prices.add_argument("--replies")
    prices.add_argument("--service")
    parser.add_argument("--max-retries", type=int, default=0)
    parser.add_argument("--open-requests", type=int, default=8)


def _ingest(args: argparse.Namespace, lines: DataFrame) -> dict:
    if not args.quarantine:
        raise SystemExit("ingest needs --quarantine")
    if args.since is None:
        jobs.ingest_fares(lines, args.table, args.quarantine, index_path=args.file_weeks)
        return {"table": args.table}
    if not (args.manifest and args.file_weeks):
        raise SystemExit("--since needs --manifest and --file-weeks")
    since = args.since if args.since.tzinfo else args.since.replace(tzinfo=dt.timezone.utc)
    files = lines.sparkSession.read.parquet(args.manifest)
    weeks = jobs.incremental_ingest(lines, files, args.table, args.quarantine, since, args.file_weeks)
    return {"table": args.table, "weeks": weeks}


def _repair(args: argparse.Namespace, spark: SparkSession) -> dict:
    store, url = jobs.converted_store(args.target), args.service or DEFAULT_SERVICE_URL
    if args.replies:
        calls = url_calls(spark.read.parquet(args.replies), args.max_retries)
    else:
        failed = with_urls(jobs.read_loaded(spark, store, args.index).where("not conversion_ok"), url)
        calls = stored(call_service(failed, HttpGet(), args.max_retries, args.open_requests), "calls")
    totals = jobs.repair_failed_conversions(spark, store, calls, args.index, url).collect()
    return {"repaired": {r[WEEK]: r["repaired"] for r in totals}, "still_failed": {r[WEEK]: r["still_failed"] for r in totals}}


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"fareweek {args.command}").getOrCreate()
    if args.command == "repair":
        print(json.dumps(_repair(args, spark)))
        return 0
    lines = read_feed(spark, args.input, root=args.root, partitions=args.partitions)
    on_error = jobs.QUARANTINE if args.quarantine else jobs.FAIL
    try:
        if args.command == "ingest":
            print(json.dumps(_ingest(args, lines)))
            return 0
        if args.command == "converted-load":
            report = jobs.converted_weekly_load(
                lines, spark.read.parquet(args.replies) if args.replies else HttpGet(),
                SearchCluster(HttpTransport(args.search)) if args.search else jobs.converted_store(args.target),
                args.skip, args.take, args.prefix, on_error, args.quarantine, args.progress, args.max_retries,
                args.service or DEFAULT_SERVICE_URL, ReplyStore(args.reply_store) if args.reply_store else None,
                args.keep_current, args.open_requests,
            )
        else:
            store = SearchCluster(HttpTransport(args.search)) if args.search else IndexStore(args.target)
            mode = REPLACE if args.replace else APPEND
            if args.command == "weekly-load":
                report = jobs.weekly_load(
                    lines, store, args.skip, args.take, args.prefix, on_error, args.quarantine, mode
                )
            else:
                load = jobs.single_index_load if args.single_index else jobs.all_weeks_load
                # Without --take, everything before the skipped weeks is loaded.
                chosen = args.skip is not None or args.take is not None
                weeks = (args.skip or 0, sys.maxsize if args.take is None else args.take) if chosen else None
                report = load(lines, store, args.prefix, on_error, args.quarantine, mode, weeks)
    except jobs.MalformedFeedError as exc:
        print(json.dumps({"error": str(exc), "invalid_lines": exc.invalid_lines}), file=sys.stderr)
        return 2
    print(json.dumps({
        "weeks": report.weeks,
        "rows_per_week": report.rows_per_week,
        "converted_per_week": report.converted_per_week,
        "failed_per_week": report.failed_per_week,
        "skipped_weeks": report.skipped_weeks,
        "invalid_lines": report.invalid_lines,
    }))
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
