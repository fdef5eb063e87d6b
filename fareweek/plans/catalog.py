"""Runnable queries over a folder of the feed's tables, each ``fn(spark, folder) -> DataFrame``.

Reports return their result lazily. Load jobs run when called (they validate, write to a new
folder under the shared checkpoint folder, and possibly rerun), then return what they wrote,
read back from the target.
"""

from __future__ import annotations

import contextlib
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareweek.functions.fields import split_fields as split_fields_expr
from fareweek.functions.prices import DEFAULT_SERVICE_URL, conversion_url, price_from_json as price_expr
from fareweek.operators import decode, documents, enrich, history, reports, weeks
from fareweek.operators.stored_replies import ReplyStore, convert_with_stored_replies
from fareweek.plans import jobs
from fareweek.schema import FARE_COLUMNS, OPTIONAL_COLUMNS, SOURCE_COLUMNS, WEEK
from fareweek.session import run_dir, stored
from fareweek.sinks import tables
from fareweek.sinks.bulk import accept_all, send_bulk
from fareweek.sinks.index_store import UPSERT, IndexStore
from fareweek.sources.tables import fare_lines, feed_files, price_replies

DEFAULT_SINCE = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
CONVERTED_COLUMNS = ["trip_price_avg", "trip_price_avg_2", "conversion_ok", "conversion_error"]


def _fares(spark: SparkSession, folder: str) -> DataFrame:
    return decode.decode_fares(fare_lines(spark, folder))


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return decode.parse_lines(fare_lines(spark, folder))


# Decoding -----------------------------------------------------------------------------------

def split_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Each line cut at every tab, empty and trailing empty fields kept."""
    return fare_lines(spark, folder).select(*SOURCE_COLUMNS, split_fields_expr("value").alias("fields"))


def decoded_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines as typed fares with their week and a zero converted price."""
    return _fares(spark, folder)


def optional_fields(spark: SparkSession, folder: str) -> DataFrame:
    return decode.optional_fields(_fares(spark, folder))


def malformed_rows(spark: SparkSession, folder: str) -> DataFrame:
    return decode.malformed_rows(fare_lines(spark, folder))


def default_converted_price(spark: SparkSession, folder: str) -> DataFrame:
    return _fares(spark, folder).select(*SOURCE_COLUMNS, "trip_price_avg", "trip_price_avg_2")


def observation_weeks(spark: SparkSession, folder: str) -> DataFrame:
    return _fares(spark, folder).select(*SOURCE_COLUMNS, "observed_date_min_as_infaredate", WEEK)


def nulls_as_na(spark: SparkSession, folder: str) -> DataFrame:
    return decode.nulls_as_na(_fares(spark, folder), OPTIONAL_COLUMNS)


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.validation_report(_parsed(spark, folder), feed_files(spark, folder))


def malformed_by_field(spark: SparkSession, folder: str) -> DataFrame:
    return reports.malformed_by_field(malformed_rows(spark, folder))


# Weeks --------------------------------------------------------------------------------------

def row_count(spark: SparkSession, folder: str) -> DataFrame:
    return weeks.row_count(_fares(spark, folder))


def distinct_weeks(spark: SparkSession, folder: str) -> DataFrame:
    return weeks.distinct_weeks(_fares(spark, folder))


def week_count(spark: SparkSession, folder: str) -> DataFrame:
    return weeks.week_count(_fares(spark, folder))


def sorted_weeks(spark: SparkSession, folder: str) -> DataFrame:
    return weeks.sorted_weeks(_fares(spark, folder))


def selected_weeks(spark: SparkSession, folder: str, skip: int = 15, take: int = 1) -> DataFrame:
    return weeks.select_weeks(_fares(spark, folder), skip, take)


def week_rows(spark: SparkSession, folder: str, week: int | None = None) -> DataFrame:
    """The fares of one week; by default the week a plain load would choose."""
    fares = _fares(spark, folder)
    if week is None:
        chosen = weeks.select_weeks(fares, 15, 1)
        return weeks.keep_weeks(fares, chosen).select(*SOURCE_COLUMNS, *FARE_COLUMNS)
    return weeks.filter_week(fares, week)


def rows_in_selected_weeks(spark: SparkSession, folder: str, skip: int = 15, take: int = 2) -> DataFrame:
    """One pass over the feed keeping the selected weeks (a broadcast semi join of <= take rows)."""
    fares = _fares(spark, folder)
    return weeks.keep_weeks(fares, weeks.select_weeks(fares, skip, take)).select(*SOURCE_COLUMNS, *FARE_COLUMNS)


def rows_per_week(spark: SparkSession, folder: str) -> DataFrame:
    return weeks.rows_per_week(_fares(spark, folder))


def weeks_per_file(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weeks_per_file(_fares(spark, folder), feed_files(spark, folder))


def weeks_changed_since(spark: SparkSession, folder: str, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    return reports.weeks_changed_since(_fares(spark, folder), feed_files(spark, folder), since)


# Documents ----------------------------------------------------------------------------------

def index_routing(spark: SparkSession, folder: str, prefix: str = documents.PLAIN_PREFIX) -> DataFrame:
    return _fares(spark, folder).select(*SOURCE_COLUMNS, WEEK, documents.index_name(prefix).alias("index"))


def json_documents(spark: SparkSession, folder: str) -> DataFrame:
    return _fares(spark, folder).select(*SOURCE_COLUMNS, documents.fare_document().alias("document"))


def index_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The (index, document) pairs the plain weekly load sends."""
    fares = _fares(spark, folder)
    chosen = weeks.keep_weeks(fares, weeks.select_weeks(fares, 15, 1))
    return documents.index_documents(chosen, documents.index_name(documents.PLAIN_PREFIX)).select(
        "index", "document"
    )


def documents_with_ids(spark: SparkSession, folder: str) -> DataFrame:
    docs = documents.index_documents(_fares(spark, folder), documents.index_name(documents.ALL_WEEKS_PREFIX))
    return docs.select(*SOURCE_COLUMNS, "index", "doc_id", "document")


# Price conversion ---------------------------------------------------------------------------

def _prices(spark: SparkSession, folder: str) -> DataFrame:
    """What a price lookup needs of each fare, decoded once and stored."""
    return stored(_fares(spark, folder).select(*SOURCE_COLUMNS, WEEK, "trip_price_avg"), "prices")


def conversion_urls(spark: SparkSession, folder: str) -> DataFrame:
    return _fares(spark, folder).select(
        *SOURCE_COLUMNS, "trip_price_avg", conversion_url("trip_price_avg", DEFAULT_SERVICE_URL).alias("url")
    )


def fetch_responses(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.fetch_responses(_prices(spark, folder), price_replies(spark, folder))


def reply_prices(spark: SparkSession, folder: str) -> DataFrame:
    return price_replies(spark, folder).select(
        "reply_id", price_expr("body").alias("price")
    )


def conversion_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.call_outcomes(price_replies(spark, folder)).select(
        "reply_id", "conversion_ok", "trip_price_avg_2", "conversion_error"
    )


def _converted(spark: SparkSession, folder: str, max_retries: int = 0) -> DataFrame:
    return enrich.convert_prices(_prices(spark, folder), price_replies(spark, folder), max_retries=max_retries)


def converted_prices(spark: SparkSession, folder: str) -> DataFrame:
    return _converted(spark, folder).select(*SOURCE_COLUMNS, *CONVERTED_COLUMNS)


def converted_with_retries(spark: SparkSession, folder: str, max_retries: int = 2) -> DataFrame:
    return _converted(spark, folder, max_retries).select(*SOURCE_COLUMNS, *CONVERTED_COLUMNS, "attempts")


def converted_rows(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.converted_rows(converted_prices(spark, folder))


def failed_rows(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.failed_rows(converted_prices(spark, folder))


def recombined_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.recombine_outcomes(stored(converted_prices(spark, folder), "converted"))


def week_outcome_summary(
    spark: SparkSession, folder: str, skip: int = 15, take: int = 2, max_retries: int = 0
) -> DataFrame:
    """Rows, converted and failed per week a converted load selects."""
    fares = _prices(spark, folder)
    chosen = weeks.keep_weeks(fares, weeks.select_weeks(fares, skip, take))
    converted = enrich.convert_prices(chosen, price_replies(spark, folder), max_retries=max_retries)
    return converted.groupBy(WEEK).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("conversion_ok")).alias("converted"),
        F.count_if(~F.col("conversion_ok")).alias("failed"),
    )


def week_outcome_summary_retries(spark: SparkSession, folder: str, max_retries: int = 2) -> DataFrame:
    """The same totals when lookups are retried after transport errors that may pass."""
    return week_outcome_summary(spark, folder, max_retries=max_retries)


def route_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest, highest and average price of every route, trip type and cabin class by week."""
    return reports.route_price_history(_fares(spark, folder))


def week_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """How complete each observation week was after every week of waiting."""
    return history.week_completeness(_fares(spark, folder), feed_files(spark, folder))


def resent_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that repeat an observation delivered before, each with the line that came first."""
    return history.resent_observations(_fares(spark, folder), feed_files(spark, folder))


def bargain_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Fares at half or less of what their route usually cost in the half-year before."""
    return history.bargain_fares(_fares(spark, folder))


def stored_reply_conversions(
    spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_SINCE, max_age: dt.timedelta = dt.timedelta(days=30)
) -> DataFrame:
    """All prices converted at ``as_of``, when the calls made until then are the stored replies.

    Later calls stand for the service, which is asked for prices without a reply of the last ``max_age``.
    """
    store, replies = ReplyStore(run_dir(spark, "stored-replies")), price_replies(spark, folder)
    store.add(replies.where(F.col("requested_at") <= F.lit(as_of)))
    later = replies.where(F.col("requested_at") > F.lit(as_of))
    converted = convert_with_stored_replies(_prices(spark, folder), store, later, after=as_of - max_age)
    return converted.select(*SOURCE_COLUMNS, *CONVERTED_COLUMNS, "reused")


def conversion_error_causes(spark: SparkSession, folder: str) -> DataFrame:
    failed = enrich.failed_rows(_converted(spark, folder))
    return failed.groupBy(WEEK, "conversion_error").agg(F.count(F.lit(1)).alias("rows"))


def service_calls_needed(spark: SparkSession, folder: str, skip: int = 15, take: int = 2) -> DataFrame:
    fares = _fares(spark, folder)
    chosen = enrich.with_urls(weeks.keep_weeks(fares, weeks.select_weeks(fares, skip, take)))
    return chosen.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("url").alias("distinct_urls"))


def approx_service_calls(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct request URLs over the whole feed (1% relative SD)."""
    urls = enrich.with_urls(_fares(spark, folder))
    return urls.agg(F.approx_count_distinct("url", 0.01).cast("double").alias("approx_distinct_urls"))


# Loads --------------------------------------------------------------------------------------

def _loaded_or_empty(spark: SparkSession, run, store: IndexStore) -> DataFrame:
    """Run a strict load; when it stops on broken lines, the result is empty."""
    try:
        report = run()
    except jobs.MalformedFeedError:
        return jobs.read_loaded(spark, store, [])
    return jobs.read_loaded(spark, store, report.indexes)


def weekly_load(spark: SparkSession, folder: str) -> DataFrame:
    """Strict plain load of the week before the 15 latest; empty when the feed has broken lines."""
    store = IndexStore(run_dir(spark, "weekly-load"))
    return _loaded_or_empty(spark, lambda: jobs.weekly_load(fare_lines(spark, folder), store), store)


def single_index_load(spark: SparkSession, folder: str) -> DataFrame:
    store = IndexStore(run_dir(spark, "single-index-load"))
    return _loaded_or_empty(spark, lambda: jobs.single_index_load(fare_lines(spark, folder), store), store)


def all_weeks_load(spark: SparkSession, folder: str) -> DataFrame:
    store = IndexStore(run_dir(spark, "all-weeks-load"))
    return _loaded_or_empty(spark, lambda: jobs.all_weeks_load(fare_lines(spark, folder), store), store)


def converted_weekly_load(spark: SparkSession, folder: str) -> DataFrame:
    """Strict converted load of the two weeks before the 15 latest."""
    store = jobs.converted_store(run_dir(spark, "converted-load"))
    return _loaded_or_empty(
        spark,
        lambda: jobs.converted_weekly_load(fare_lines(spark, folder), price_replies(spark, folder), store),
        store,
    )


def weekly_load_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    root = run_dir(spark, "weekly-load-quarantine")
    store = IndexStore(root + "/index")
    report = jobs.weekly_load(fare_lines(spark, folder), store, on_error=jobs.QUARANTINE,
                              quarantine_path=root + "/quarantine")
    return jobs.read_loaded(spark, store, report.indexes)


def weekly_load_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantining weekly load run twice in replace mode: the week holds each line once."""
    root = run_dir(spark, "weekly-load-rerun")
    store = IndexStore(root + "/index")
    report = None
    for _ in range(2):
        report = jobs.weekly_load(fare_lines(spark, folder), store, on_error=jobs.QUARANTINE,
                                  quarantine_path=root + "/quarantine", mode=tables.REPLACE)
    return jobs.read_loaded(spark, store, report.indexes)


class StoppingStore(IndexStore):
    """Stands for a load that is stopped: the second index gets half of its documents, then no more."""

    def write(self, docs: DataFrame, mode: str = tables.APPEND) -> None:
        second = not self.read(docs.sparkSession).isEmpty()
        super().write(docs.where(F.crc32("doc_id") % 2 == 0) if second else docs, mode)
        if second:
            raise InterruptedError("stopped while writing an index")


def converted_load_resume(spark: SparkSession, folder: str) -> DataFrame:
    """A converted load that stops while it writes its second week, then is restarted and finishes."""
    root = run_dir(spark, "converted-load-resume")
    store = jobs.converted_store(root + "/index")
    args = dict(on_error=jobs.QUARANTINE, quarantine_path=root + "/quarantine", progress_path=root + "/progress")
    stopping = StoppingStore(store.path, store.side_columns)
    with contextlib.suppress(InterruptedError):
        jobs.converted_weekly_load(fare_lines(spark, folder), price_replies(spark, folder), stopping, **args)
    report = jobs.converted_weekly_load(fare_lines(spark, folder), price_replies(spark, folder), store, **args)
    return jobs.read_loaded(spark, store, report.indexes)


def scheduled_converted_load(spark: SparkSession, folder: str, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """A converted load run for the files delivered up to ``since``, and again when all have arrived."""
    root = run_dir(spark, "scheduled-load")
    store, replies = jobs.converted_store(root + "/index"), ReplyStore(root + "/replies")
    lines, files = fare_lines(spark, folder), feed_files(spark, folder)
    early = files.where(F.col("delivered_at") <= F.lit(since)).select("file_name")
    loaded: set[str] = set()
    for delivered in (lines.join(early, "file_name", "left_semi"), lines):
        report = jobs.converted_weekly_load(
            delivered, price_replies(spark, folder), store, on_error=jobs.QUARANTINE, quarantine_path=root + "/quarantine",
            progress_path=root + "/progress", replies=replies, keep_current=True,
        )
        loaded.update(report.indexes)
    return jobs.read_loaded(spark, store, sorted(loaded))


def repaired_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """A converted load whose failed rows are then looked up once more, with each URL's second call."""
    root = run_dir(spark, "repaired-conversions")
    store = jobs.converted_store(root + "/index")
    replies = price_replies(spark, folder)
    report = jobs.converted_weekly_load(fare_lines(spark, folder), replies, store, on_error=jobs.QUARANTINE,
                                        quarantine_path=root + "/quarantine")
    jobs.repair_failed_conversions(spark, store, enrich.second_calls(replies), report.indexes)
    return jobs.read_loaded(spark, store, report.indexes)


def upsert_weekly_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Index the chosen week's documents by id twice; the index keeps one document per line."""
    root = run_dir(spark, "upsert-weekly")
    store = IndexStore(root + "/index")
    report = None
    for _ in range(2):
        report = jobs.weekly_load(fare_lines(spark, folder), store, on_error=jobs.QUARANTINE,
                                  quarantine_path=root + "/quarantine", mode=UPSERT)
    return store.read(spark, report.indexes).select(*SOURCE_COLUMNS, "index", "doc_id", "document")


def sink_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Append the chosen week's fares to an empty week-partitioned table and read it back."""
    path = run_dir(spark, "sink-weekly")
    fares = _fares(spark, folder)
    chosen = weeks.select_weeks(fares, 15, 1)
    picked = [r[WEEK] for r in chosen.collect()]
    if picked:
        tables.write_fare_table(weeks.keep_weeks(fares, picked), path, tables.APPEND)
    return tables.read_fare_table(spark, path).select(*FARE_COLUMNS)


def bulk_index_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk requests (<= 1000 documents, <= 1 MB) for every fare document, against a transport
    that accepts all; one row per request."""
    docs = documents.index_documents(_fares(spark, folder), documents.index_name(documents.ALL_WEEKS_PREFIX))
    return send_bulk(docs, accept_all)


def ingest_fares(spark: SparkSession, folder: str) -> DataFrame:
    root = run_dir(spark, "ingest")
    jobs.ingest_fares(fare_lines(spark, folder), root + "/fares", root + "/quarantine")
    return tables.read_fare_table(spark, root + "/fares")


def incremental_ingest(spark: SparkSession, folder: str, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Build the table from files delivered up to ``since``, then merge in the later ones."""
    root = run_dir(spark, "incremental-ingest")
    lines, files = fare_lines(spark, folder), feed_files(spark, folder)
    for ingest in (jobs.initial_ingest, jobs.incremental_ingest):
        ingest(lines, files, root + "/fares", root + "/quarantine", since, root + "/file-weeks")
    return tables.read_fare_table(spark, root + "/fares")


def flagship(spark: SparkSession, folder: str) -> DataFrame:
    """The plain weekly load with quarantine: what a daily run of the loader returns."""
    return weekly_load_quarantine(spark, folder)


