"""End-to-end load jobs.

Every job decodes the feed once, into a stored table (``stage_lines``). Validation (``week_profile``:
per-week valid rows and the invalid line count in one aggregate) reads two columns of it before
anything else is written; a strict job stops there when any line is broken. Weeks are chosen on the
driver from that profile, which holds one row per week present, and the writes read only those weeks.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareweek.functions.prices import DEFAULT_SERVICE_URL
from fareweek.operators.decode import decoded_from, malformed_from, stage_lines
from fareweek.operators.documents import (
    ALL_WEEKS_PREFIX,
    CONVERTED_PREFIX,
    PLAIN_PREFIX,
    index_documents,
    index_name,
    parse_documents,
)
from fareweek.operators.enrich import convert_prices, convert_with_calls
from fareweek.operators.service import Transport, convert_prices_live
from fareweek.operators.stored_replies import ReplyStore, convert_with_stored_replies
from fareweek.operators.weeks import DEFAULT_SKIP, WeekProfile, keep_weeks, week_digests, week_profile
from fareweek.schema import FARE_COLUMNS, SOURCE_COLUMNS, WEEK
from fareweek.session import stored
from fareweek.sinks.bulk import SearchCluster
from fareweek.sinks.index_store import UPSERT, IndexStore
from fareweek.sinks.tables import (
    APPEND,
    REPLACE,
    read_partitioned,
    read_quarantine,
    write_fare_table,
    write_partitioned,
    write_quarantine,
)

FAIL = "fail"
QUARANTINE = "quarantine"

OUTCOME_COLUMNS = (("conversion_ok", T.BooleanType()), ("conversion_error", T.StringType()))


class MalformedFeedError(ValueError):
    """A strict load met lines it cannot decode; nothing was written."""

    def __init__(self, invalid_lines: int):
        super().__init__(f"{invalid_lines} feed lines cannot be decoded; nothing was written")
        self.invalid_lines = invalid_lines


@dataclass
class LoadReport:
    """What a load did: the weeks chosen, rows per loaded week and the outcome totals."""

    weeks: list[int]
    rows_per_week: dict[int, int]
    invalid_lines: int
    indexes: list[str]
    converted_per_week: dict[int, int] = field(default_factory=dict)
    failed_per_week: dict[int, int] = field(default_factory=dict)
    skipped_weeks: list[int] = field(default_factory=list)


def _validate(parsed: DataFrame, on_error: str, quarantine_path: str | None) -> WeekProfile:
    if on_error not in (FAIL, QUARANTINE):
        raise ValueError(f"on_error must be {FAIL!r} or {QUARANTINE!r}")
    profile = week_profile(parsed)
    if profile.invalid_lines and on_error == FAIL:
        raise MalformedFeedError(profile.invalid_lines)
    if on_error == QUARANTINE:
        if quarantine_path is None:
            raise ValueError("a quarantining load needs a quarantine path")
        write_quarantine(malformed_from(parsed), quarantine_path)
    return profile


def weekly_load(
    lines: DataFrame,
    store: IndexStore | SearchCluster,
    skip: int = DEFAULT_SKIP,
    take: int = 1,
    prefix: str = PLAIN_PREFIX,
    on_error: str = FAIL,
    quarantine_path: str | None = None,
    mode: str = APPEND,
) -> LoadReport:
    """Load the ``take`` weeks before the ``skip`` latest into one index per week.

    Strict by default: any broken line raises ``MalformedFeedError`` before a write. With
    ``on_error="quarantine"`` broken lines go to ``quarantine_path`` and the rest load.
    ``mode="replace"`` re-indexes the chosen weeks instead of appending, so a rerun leaves one
    document per source line.
    """
    parsed = stage_lines(lines)
    profile = _validate(parsed, on_error, quarantine_path)
    weeks = profile.select(skip, take)
    indexes = [f"{prefix}-{w}" for w in weeks]
    report = LoadReport(weeks, {w: profile.rows[w] for w in weeks}, profile.invalid_lines, indexes)
    if weeks:
        fares = keep_weeks(decoded_from(parsed), weeks)
        store.write(index_documents(fares, index_name(prefix)), mode)
    return report


def single_index_load(
    lines: DataFrame, store: IndexStore | SearchCluster, index: str = ALL_WEEKS_PREFIX, on_error: str = FAIL,
    quarantine_path: str | None = None, mode: str = APPEND, weeks: tuple[int, int] | None = None,
) -> LoadReport:
    """Load every valid line into one index; ``weeks``, as (skip, take), narrows the history."""
    report = _history_load(lines, store, F.lit(index), on_error, quarantine_path, mode, weeks)
    report.indexes = [index]
    return report


def all_weeks_load(
    lines: DataFrame, store: IndexStore | SearchCluster, prefix: str = ALL_WEEKS_PREFIX, on_error: str = FAIL,
    quarantine_path: str | None = None, mode: str = APPEND, weeks: tuple[int, int] | None = None,
) -> LoadReport:
    """Route every valid line to the index of its own week, all weeks in one write pass.

    ``weeks``, as (skip, take), narrows the history to the ``take`` weeks before the ``skip`` latest.
    """
    report = _history_load(lines, store, index_name(prefix), on_error, quarantine_path, mode, weeks)
    report.indexes = [f"{prefix}-{w}" for w in report.weeks]
    return report


def _history_load(
    lines: DataFrame, store: IndexStore | SearchCluster, index: Column, on_error: str,
    quarantine_path: str | None, mode: str, weeks: tuple[int, int] | None,
) -> LoadReport:
    parsed = stage_lines(lines)
    profile = _validate(parsed, on_error, quarantine_path)
    fares, chosen = decoded_from(parsed), profile.weeks
    if weeks is not None:
        chosen = profile.select(*weeks)
        fares = keep_weeks(fares, chosen)
    if chosen:
        store.write(index_documents(fares, index), mode)
    return LoadReport(chosen, {w: profile.rows[w] for w in chosen}, profile.invalid_lines, [])


def converted_store(path: str) -> IndexStore:
    """An index store that keeps the conversion outcome beside each document."""
    return IndexStore(path, OUTCOME_COLUMNS)


_PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("index", T.StringType()),
        T.StructField("observation_week", T.IntegerType()),
        T.StructField("rows", T.LongType()),
        T.StructField("converted", T.LongType()),
        T.StructField("failed", T.LongType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("digest", T.StringType()),
    ]
)


def completed_indexes(spark: SparkSession, progress_path: str) -> DataFrame:
    """The progress log of a resumable load: one row per index recorded as complete."""
    return read_partitioned(spark, progress_path, _PROGRESS_SCHEMA)


def converted_weekly_load(
    lines: DataFrame,
    prices: DataFrame | Transport,
    store: IndexStore | SearchCluster,
    skip: int = DEFAULT_SKIP,
    take: int = 2,
    prefix: str = CONVERTED_PREFIX,
    on_error: str = FAIL,
    quarantine_path: str | None = None,
    progress_path: str | None = None,
    max_retries: int = 0,
    service_url: str = DEFAULT_SERVICE_URL,
    replies: ReplyStore | None = None,
    keep_current: bool = False,
    open_requests: int = 1,
) -> LoadReport:
    """Load the ``take`` weeks before the ``skip`` latest, converting each average price.

    ``prices`` is a log of the price service's replies, or a transport that calls the live service.
    Converted and failed rows go to the same weekly index; the outcome columns sit beside the
    document. The weeks still to load are converted in one pass and checkpointed to the shared
    folder (so lookups run once even though the rows are both written and counted); then each
    week's index is replaced from the checkpoint and the week is recorded in the progress log at
    ``progress_path`` when given. A restarted load skips weeks the log records and replaces a
    week that was only partly written, and loads a week again when the feed now has other rows of it
    than the log records, be it a corrected file with as many rows.

    A load that runs whenever files have arrived needs two more arguments. With ``replies``, each price
    is asked for once over all runs, failures included. With ``keep_current``, weeks that earlier runs
    loaded are brought up to date too, selected again or not.
    """
    spark = lines.sparkSession
    parsed = stage_lines(lines)
    profile = _validate(parsed, on_error, quarantine_path)
    weeks = profile.select(skip, take)
    done: dict[int, str] = {}
    if progress_path is not None:
        log = completed_indexes(spark, progress_path).collect()
        done = {r[WEEK]: r["digest"] for r in log if r["index"] == f"{prefix}-{r[WEEK]}"}
    elif keep_current:
        raise ValueError("keeping loaded weeks current needs a progress log")
    if keep_current:
        weeks = sorted({*weeks, *(w for w in done if w in profile.rows)})
    report = LoadReport(weeks, {w: profile.rows[w] for w in weeks}, profile.invalid_lines,
                        [f"{prefix}-{w}" for w in weeks])
    digests = week_digests(decoded_from(parsed), weeks) if progress_path is not None else {}
    pending = [w for w in weeks if w not in done or done[w] != digests[w]]
    report.skipped_weeks = [w for w in weeks if w not in pending]
    if not pending:
        return report
    # All pending weeks are converted in one pass. The result is stored, so each lookup runs once
    # though the rows are both counted and written, one week at a time.
    fares = keep_weeks(decoded_from(parsed), pending)
    if replies is not None:
        converted = convert_with_stored_replies(
            fares, replies, prices, None, False, service_url, max_retries, open_requests
        )
    elif isinstance(prices, DataFrame):
        converted = convert_prices(fares, prices, service_url, max_retries)
    else:
        converted = convert_prices_live(fares, prices, service_url, max_retries, open_requests)
    converted = stored(converted, "converted")
    totals = {
        r[WEEK]: (r["rows"], r["converted"])
        for r in converted.groupBy(WEEK)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("conversion_ok")).alias("converted"))
        .collect()
    }
    for week in pending:
        index = f"{prefix}-{week}"
        rows, ok = totals.get(week, (0, 0))
        week_rows = converted.where(F.col(WEEK) == week)
        docs = index_documents(week_rows, F.lit(index), extra=["conversion_ok", "conversion_error"])
        store.write(docs, REPLACE)
        report.converted_per_week[week] = ok
        report.failed_per_week[week] = rows - ok
        if progress_path is not None:
            record = spark.createDataFrame(
                [(index, week, rows, ok, rows - ok, dt.datetime.now(dt.timezone.utc), digests[week])], _PROGRESS_SCHEMA
            )
            write_partitioned(record, progress_path, "index", REPLACE)
    return report


def repair_failed_conversions(
    spark: SparkSession, store: IndexStore, calls: DataFrame, indexes: list[str], service_url: str = DEFAULT_SERVICE_URL
) -> DataFrame:
    """Give rows of a converted load that are marked as failed the outcome of a new lookup.

    ``calls`` holds the new calls by URL (url, status, body, error, attempts). Failed rows with a
    call are updated in place, even if they fail again; all others stay as they are. Returns
    ``repaired`` and ``still_failed`` rows per week, rows without a new call among the latter.
    """
    failed = read_loaded(spark, store, indexes).where(~F.col("conversion_ok"))
    again = stored(convert_with_calls(failed, calls, service_url), "repaired")
    docs = index_documents(again.where("attempts > 0"), F.col("index"), extra=["conversion_ok", "conversion_error"])
    store.write(docs, UPSERT)
    return again.groupBy(WEEK).agg(
        F.count_if("conversion_ok").alias("repaired"), F.count_if(~F.col("conversion_ok")).alias("still_failed")
    )


def read_loaded(spark: SparkSession, store: IndexStore, indexes: list[str]) -> DataFrame:
    """A load's indexes read back: index, file_name, line_no, the 31 columns, then side columns."""
    side = [n for n, _ in store.side_columns]
    parsed = parse_documents(store.read(spark, indexes), keep=["index", *SOURCE_COLUMNS, *side])
    return parsed.select("index", *SOURCE_COLUMNS, *FARE_COLUMNS, *side)


def ingest_fares(
    lines: DataFrame, table_path: str, quarantine_path: str, mode: str = APPEND, index_path: str | None = None
) -> None:
    """Decode the feed into a week-partitioned typed table and quarantine its invalid lines.

    Lines are decoded once for both writes; each lands in exactly one of them. ``index_path`` names a
    table that then holds how many rows each file has of each week, see ``incremental_ingest``.
    """
    parsed = stage_lines(lines)
    write_quarantine(malformed_from(parsed), quarantine_path, "append" if mode == APPEND else "overwrite")
    write_fare_table(decoded_from(parsed), table_path, mode)
    if index_path is not None:
        file_weeks(decoded_from(parsed)).write.mode("append" if mode == APPEND else "overwrite").parquet(index_path)


def file_weeks(fares: DataFrame) -> DataFrame:
    """How many rows each file has of each week."""
    return fares.groupBy("file_name", WEEK).agg(F.count(F.lit(1)).alias("rows"))


_FILE_WEEKS_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField(WEEK, T.IntegerType()), T.StructField("rows", T.LongType())]
)


def _append_missing(rows: DataFrame, present: DataFrame, key: list[str], path: str) -> None:
    """Append the rows whose key is not among those present, so that a repeated run adds nothing."""
    stored(rows.join(present.select(*key), key, "left_anti").select(*rows.columns), "missing").write.mode("append").parquet(path)


def incremental_ingest(
    lines: DataFrame,
    files: DataFrame,
    table_path: str,
    quarantine_path: str,
    since: dt.datetime,
    index_path: str,
) -> list[int]:
    """Merge files delivered after ``since`` into a typed table built from the earlier ones.

    Only weeks that new files touch are rebuilt, each from the valid lines of all files, and swapped
    in by dynamic partition overwrite; other week partitions are not rewritten. The index at
    ``index_path`` tells which earlier files hold such a week: no others are decoded. The table itself
    is never read, so a run that was stopped while it replaced partitions is made good by the next one
    with the same ``since``. Returns the rebuilt weeks.
    """
    spark = lines.sparkSession
    new_files = files.where(F.col("delivered_at") > F.lit(since)).select("file_name").distinct()
    new = stage_lines(lines.join(new_files, "file_name", "left_semi"))
    found = file_weeks(decoded_from(new))
    weeks = sorted(r[WEEK] for r in found.select(WEEK).distinct().collect())
    index = read_partitioned(spark, index_path, _FILE_WEEKS_SCHEMA)
    if weeks:
        holding = keep_weeks(index, weeks).select("file_name").distinct().join(new_files, "file_name", "left_anti")
        old = stage_lines(lines.join(holding, "file_name", "left_semi"))
        write_fare_table(keep_weeks(decoded_from(new.union(old)), weeks), table_path, REPLACE)
    _append_missing(malformed_from(new), read_quarantine(spark, quarantine_path), SOURCE_COLUMNS, quarantine_path)
    _append_missing(found, index, ["file_name", WEEK], index_path)
    return weeks


def initial_ingest(lines: DataFrame, files: DataFrame, table_path: str, quarantine_path: str,
                   since: dt.datetime, index_path: str) -> None:
    """Build the typed table, and the index of its files, from files delivered at or before ``since``."""
    old_files = files.where(F.col("delivered_at") <= F.lit(since)).select("file_name")
    ingest_fares(lines.join(old_files, "file_name", "left_semi"), table_path, quarantine_path, index_path=index_path)


def default_paths(root: str) -> dict[str, str]:
    return {name: os.path.join(root, name) for name in ("index", "quarantine", "progress", "table")}
