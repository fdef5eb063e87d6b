"""Price conversion through the price service, with per-row outcomes.

The service is represented by its call log (``price_replies``: url, requested_at, reply_id,
status, body, error). A lookup of a URL gets the URL's first call; with retries, attempt k gets
its k-th call. Everything is a join or an aggregate, so lookups are deterministic, happen once
per distinct URL and never repeat when a result is read twice.

Per-URL chains are computed with partial aggregates (``min`` over a struct ordered by
``requested_at, reply_id``), so a URL called hundreds of times never lands in one task whole. The
per-URL table is stored, and fares get its rows through ``look_up``, which leaves fares of popular
prices where they are: one price may belong to most fares without filling a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareweek.functions.prices import DEFAULT_SERVICE_URL, conversion_url, outcome_error, price_from_json
from fareweek.operators.lookup import look_up
from fareweek.schema import CONVERTED_PRICE, SOURCE_COLUMNS
from fareweek.session import stored

FAILED_PRICE = -1.0
NO_REPLY = "no_reply"

# Transport errors after which a lookup is not retried: timeouts, unknown hosts, TLS failures.
NOT_RETRYABLE_PATTERN = r"(?i)(timed out|unknown host|tls)"

_CALL = "_call"
_CALL_FIELDS = ["requested_at", "reply_id", "status", "body", "error"]


def with_urls(fares: DataFrame, base_url: str = DEFAULT_SERVICE_URL) -> DataFrame:
    """Add ``url``, the service request for each fare's average price."""
    return fares.withColumn("url", conversion_url("trip_price_avg", base_url))


def clean_body(body: Column) -> Column:
    """A reply body with line breaks removed and an empty string for no body."""
    return F.coalesce(F.regexp_replace(body, "[\r\n]", ""), F.lit(""))


def _retryable(call: Column) -> Column:
    status = call.getField("status")
    error = F.coalesce(call.getField("error"), F.lit(""))
    return status.isNull() & ~error.rlike(NOT_RETRYABLE_PATTERN)


def _next_calls(calls: DataFrame, before: DataFrame) -> DataFrame:
    """Per URL of ``before``, the earliest call after the one it holds."""
    later = calls.join(before.select("url", F.col(_CALL).alias("_prev")), "url").where(F.col(_CALL) > F.col("_prev"))
    return later.groupBy("url").agg(F.min(_CALL).alias(_CALL))


def second_calls(replies: DataFrame) -> DataFrame:
    """Per URL called more than once, its second call: url, status, body, error, attempts."""
    calls = replies.select("url", F.struct(*_CALL_FIELDS).alias(_CALL))
    second = _next_calls(calls, calls.groupBy("url").agg(F.min(_CALL).alias(_CALL)))
    return second.select("url", *[f"{_CALL}.{name}" for name in ("status", "body", "error")], F.lit(2).alias("attempts"))


def url_calls(replies: DataFrame, max_retries: int = 0) -> DataFrame:
    """Per URL, the call a lookup ends on, and how many calls it used.

    Attempt 1 is the URL's earliest call (by requested_at, then reply_id). After a retryable
    failure (no status, and an error that is not a timeout, unknown host or TLS failure) the
    lookup moves to the next call, at most ``max_retries`` times.
    """
    if max_retries < 0:
        raise ValueError("max_retries must not be negative")
    calls = replies.select("url", F.struct(*_CALL_FIELDS).alias(_CALL))
    first = calls.groupBy("url").agg(F.min(_CALL).alias(_CALL))
    # Step k holds, for URLs whose step k-1 call failed retryably, their next call. Each step is
    # a partial aggregate over the later calls of the still-retrying URLs only.
    steps = [first]
    for _ in range(max_retries):
        steps.append(_next_calls(calls, steps[-1].where(_retryable(F.col(_CALL)))))
    current = first.withColumn("attempts", F.lit(1))
    for attempt, step in enumerate(steps[1:], start=2):
        later = step.select("url", F.col(_CALL).alias("_next"))
        current = current.join(later, "url", "left").select(
            "url",
            F.coalesce(F.col("_next"), F.col(_CALL)).alias(_CALL),
            F.when(F.col("_next").isNotNull(), F.lit(attempt)).otherwise(F.col("attempts")).alias("attempts"),
        )
    return current.select(
        "url",
        F.col(_CALL).getField("requested_at").alias("requested_at"),
        F.col(_CALL).getField("reply_id").alias("reply_id"),
        F.col(_CALL).getField("status").alias("status"),
        F.col(_CALL).getField("body").alias("body"),
        F.col(_CALL).getField("error").alias("error"),
        F.col("attempts").cast("int").alias("attempts"),
    )


def call_outcomes(calls: DataFrame) -> DataFrame:
    """Tag calls (status, body columns) with conversion_ok, trip_price_avg_2, conversion_error."""
    price = price_from_json("body")
    status = F.col("status")
    ok = status.between(200, 299) & price.isNotNull()
    return calls.select(
        "*",
        F.coalesce(ok, F.lit(False)).alias("conversion_ok"),
        F.when(ok, price).otherwise(F.lit(FAILED_PRICE)).alias(CONVERTED_PRICE),
        F.when(ok, F.lit(None).cast("string")).otherwise(outcome_error(status, price)).alias("conversion_error"),
    )


def fetch_responses(fares: DataFrame, replies: DataFrame, base_url: str = DEFAULT_SERVICE_URL) -> DataFrame:
    """Each fare's request URL with the status, body and error its lookup got.

    A URL never called gives status null, an empty body and the error ``no reply``. ``fares`` are read
    more than once, so pass stored ones.
    """
    calls = stored(url_calls(replies).drop("attempts"), "calls")
    joined = look_up(with_urls(fares, base_url).select(*SOURCE_COLUMNS, "url"), calls, "url")
    called = F.col("reply_id").isNotNull()
    return joined.select(
        *SOURCE_COLUMNS,
        "url",
        "status",
        clean_body(F.col("body")).alias("body"),
        F.when(called, F.col("error")).otherwise(F.lit("no reply")).alias("error"),
    )


def convert_prices(
    fares: DataFrame,
    replies: DataFrame,
    base_url: str = DEFAULT_SERVICE_URL,
    max_retries: int = 0,
) -> DataFrame:
    """Fares with ``trip_price_avg_2`` converted, ``conversion_ok`` and ``conversion_error``.

    Every input row comes out exactly once. Failures keep their row with -1.0 as the price and a
    cause: ``no_reply`` (URL never answered), ``transport``, ``status`` or ``body``. The output
    also carries ``attempts``, the number of calls the lookup used. ``fares`` are read more than once,
    so pass stored ones.
    """
    return convert_with_calls(fares, url_calls(replies, max_retries), base_url)


def convert_with_calls(
    fares: DataFrame, calls: DataFrame, base_url: str = DEFAULT_SERVICE_URL, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Join fares to a per-URL calls table (url, status, body, error, attempts) and tag outcomes.

    Calls without attempts stand for URLs that are known to give no reply. Columns of ``calls`` named in
    ``keep`` come along.
    """
    outcomes = call_outcomes(calls).select(
        "url",
        F.col(CONVERTED_PRICE).alias("_converted"),
        F.col("conversion_ok").alias("_ok"),
        F.col("conversion_error").alias("_error"),
        F.col("attempts").alias("_attempts"),
        *keep,
    )
    rows = with_urls(fares.drop(CONVERTED_PRICE, "conversion_ok", "conversion_error"), base_url)
    joined = look_up(rows, stored(outcomes, "outcomes"), "url")
    called = F.coalesce(F.col("_attempts"), F.lit(0)) > 0
    return joined.select(
        *[c for c in joined.columns if not c.startswith("_") and c != "url" and c not in keep],
        F.when(called, F.col("_converted")).otherwise(F.lit(FAILED_PRICE)).alias(CONVERTED_PRICE),
        F.when(called, F.col("_ok")).otherwise(F.lit(False)).alias("conversion_ok"),
        F.when(called, F.col("_error")).otherwise(F.lit(NO_REPLY)).alias("conversion_error"),
        F.coalesce(F.col("_attempts"), F.lit(0)).alias("attempts"),
        *keep,
    )


def converted_rows(converted: DataFrame) -> DataFrame:
    return converted.where(F.col("conversion_ok"))


def failed_rows(converted: DataFrame) -> DataFrame:
    return converted.where(~F.col("conversion_ok"))


def recombine_outcomes(converted: DataFrame) -> DataFrame:
    """Converted rows followed by failed rows, duplicates kept: a union all of the two branches.

    Both branches read ``converted``, so pass a stored table.
    """
    return converted_rows(converted).unionByName(failed_rows(converted))
