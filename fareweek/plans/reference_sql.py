"""DuckDB statements stating what the catalog's queries return, used to test them.

Each statement runs over the feed's tables registered as views under their own names
(``fare_lines``, ``feed_files``, ``price_replies``). They share a decoder written in SQL from
the same field list, independently of the Spark decoder: ``PARSED`` checks and casts every
field, ``FARES`` keeps the valid lines.
"""

from __future__ import annotations

from fareweek.functions.prices import DEFAULT_SERVICE_URL
from fareweek.schema import FARE_COLUMNS, FEED_FIELDS, OPTIONAL_COLUMNS

_INT_RE = "[+-]?[0-9]+"
_DECIMAL_RE = r"([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_HEX_RE = r"0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+"
_DOUBLE_RE = rf"[\x00-\x20]*[+-]?(NaN|Infinity|({_DECIMAL_RE}|{_HEX_RE})[fFdD]?)[\x00-\x20]*"


def _field_sql(pos: int, name: str, kind: str) -> tuple[str, str]:
    t = f"f[{pos + 1}]"
    if kind == "text":
        return t, "false"
    if kind == "double":
        value = (
            f"CASE WHEN regexp_full_match({t}, '{_DOUBLE_RE}') "
            f"THEN TRY_CAST(regexp_replace(trim({t}), '[dDfF]$', '') AS DOUBLE) END"
        )
        return value, f"({value}) IS NULL"
    value = f"CASE WHEN regexp_full_match({t}, '{_INT_RE}') THEN TRY_CAST({t} AS INTEGER) END"
    if kind == "opt":
        return value, f"({t} <> '' AND ({value}) IS NULL)"
    return value, f"({value}) IS NULL"


def _parsed_sql() -> str:
    typed, broken = [], []
    for pos, (name, kind) in enumerate(FEED_FIELDS):
        value, bad = _field_sql(pos, name, kind)
        typed.append(f"{value} AS {name}")
        broken.append(f"CASE WHEN {bad} THEN {pos} END")
    return (
        "SELECT file_name, line_no, value, CAST(len(f) AS INTEGER) AS field_count, "
        f"CAST(CASE WHEN len(f) >= 29 THEN least({', '.join(broken)}) END AS INTEGER) AS error_field, "
        + ", ".join(typed)
        + " FROM (SELECT file_name, line_no, value, string_split(value, chr(9)) AS f FROM fare_lines) s"
    )


_FARE_SELECT = ", ".join(
    c if c not in ("observation_week", "trip_price_avg_2") else
    ("CAST((CAST(observed_date_min_as_infaredate AS BIGINT) - 3) // 7 + 1 AS INTEGER) AS observation_week"
     if c == "observation_week" else "CAST(0.0 AS DOUBLE) AS trip_price_avg_2")
    for c in FARE_COLUMNS
)

#: Common table expressions: parsed (every line), malformed (invalid lines), fares (valid lines).
DECODER_CTES = (
    f"parsed AS ({_parsed_sql()}), "
    "malformed AS (SELECT file_name, line_no, value, field_count, error_field FROM parsed "
    "WHERE field_count < 29 OR error_field IS NOT NULL), "
    f"fares AS (SELECT file_name, line_no, {_FARE_SELECT} FROM parsed "
    "WHERE field_count >= 29 AND error_field IS NULL)"
)

_FARE_COLS = ", ".join(FARE_COLUMNS)


def _selected(skip: int, take: int) -> str:
    return (
        "selected AS (SELECT observation_week FROM (SELECT DISTINCT observation_week FROM fares) w "
        f"ORDER BY observation_week DESC LIMIT {take} OFFSET {skip})"
    )


def _with(*ctes: str) -> str:
    return "WITH " + ", ".join((DECODER_CTES, *ctes)) + " "


# Reply handling: first call per URL, JSON price, outcome.
def _price_of(body: str) -> str:
    """The price in a reply body: a top-level JSON number, or a string that spells one as fares do."""
    b = f"trim({body})"
    price = f"json_extract({b}, '$.price')"
    text = f"json_extract_string({b}, '$.price')"
    return (
        f"CASE WHEN json_valid({b}) AND json_type({b}) = 'OBJECT' THEN "
        f"CASE WHEN json_type({price}) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST({text} AS DOUBLE) "
        f"WHEN json_type({price}) = 'VARCHAR' AND "
        f"regexp_full_match({text}, '{_DOUBLE_RE}') "
        f"THEN TRY_CAST(regexp_replace(trim({text}), '[dDfF]$', '') AS DOUBLE) END END"
    )


_CALLS = (
    "calls AS (SELECT url, reply_id, status, error, coalesce(regexp_replace(body, '[\\r\\n]', '', 'g'), '') AS body, body AS raw_body, "
    "row_number() OVER (PARTITION BY url ORDER BY requested_at, reply_id) AS k FROM price_replies), "
    f"priced AS (SELECT *, {_price_of('raw_body')} AS price FROM calls), "
    "outcome AS (SELECT *, coalesce(status BETWEEN 200 AND 299 AND price IS NOT NULL, false) AS ok, "
    "CASE WHEN status IS NULL THEN 'transport' WHEN status < 200 OR status > 299 THEN 'status' "
    "WHEN price IS NULL THEN 'body' END AS cause FROM priced)"
)

# Non-finite prices are spelled as the JVM prints them.
_PRICE_TEXT = (
    "CASE WHEN isnan(trip_price_avg) THEN 'NaN' WHEN trip_price_avg = 'infinity'::DOUBLE THEN 'Infinity' "
    "WHEN trip_price_avg = '-infinity'::DOUBLE THEN '-Infinity' ELSE CAST(trip_price_avg AS VARCHAR) END"
)
_URLS = (
    f"urls AS (SELECT file_name, line_no, trip_price_avg, observation_week, "
    f"'{DEFAULT_SERVICE_URL}?price=' || {_PRICE_TEXT} AS url FROM fares)"
)

_CONVERTED = (
    "converted AS (SELECT u.file_name, u.line_no, u.trip_price_avg, u.observation_week, "
    "CASE WHEN o.ok THEN o.price ELSE -1.0 END AS trip_price_avg_2, coalesce(o.ok, false) AS conversion_ok, "
    "CASE WHEN o.url IS NULL THEN 'no_reply' WHEN o.ok THEN NULL ELSE o.cause END AS conversion_error "
    "FROM urls u LEFT JOIN (SELECT * FROM outcome WHERE k = 1) o ON u.url = o.url)"
)

_CONVERTED_COLS = "file_name, line_no, trip_price_avg, trip_price_avg_2, conversion_ok, conversion_error"

SQL: dict[str, str] = {
    "split_fields": "SELECT file_name, line_no, string_split(value, chr(9)) AS fields FROM fare_lines",
    "decode_fares": _with() + f"SELECT file_name, line_no, {_FARE_COLS} FROM fares",
    "optional_fields": _with() + f"SELECT file_name, line_no, {', '.join(OPTIONAL_COLUMNS)} FROM fares",
    "malformed_rows": _with() + "SELECT * FROM malformed",
    "default_converted_price": _with() + "SELECT file_name, line_no, trip_price_avg, trip_price_avg_2 FROM fares",
    "observation_week": _with()
    + "SELECT file_name, line_no, observed_date_min_as_infaredate, observation_week FROM fares",
    "nulls_as_na": _with()
    + "SELECT file_name, line_no, "
    + ", ".join(f"coalesce(CAST({c} AS VARCHAR), 'n/a') AS {c}" for c in OPTIONAL_COLUMNS)
    + " FROM fares",
    "validation_report": _with()
    + "SELECT f.file_name, f.delivered_at, CAST(count(p.line_no) AS BIGINT) AS lines, "
    "CAST(count(p.line_no) FILTER (WHERE p.field_count >= 29 AND p.error_field IS NULL) AS BIGINT) AS valid_lines, "
    "CAST(count(p.line_no) FILTER (WHERE NOT (p.field_count >= 29 AND p.error_field IS NULL)) AS BIGINT) AS invalid_lines "
    "FROM feed_files f LEFT JOIN parsed p ON f.file_name = p.file_name GROUP BY f.file_name, f.delivered_at",
    "malformed_by_field": _with()
    + "SELECT error_field, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT file_name) AS BIGINT) AS files "
    "FROM malformed GROUP BY error_field",
    "row_count": _with() + "SELECT CAST(count(*) AS BIGINT) AS row_count FROM fares",
    "distinct_weeks": _with() + "SELECT DISTINCT observation_week FROM fares",
    "week_count": _with() + "SELECT CAST(count(DISTINCT observation_week) AS BIGINT) AS week_count FROM fares",
    "sorted_weeks": _with()
    + "SELECT observation_week, CAST(row_number() OVER (ORDER BY observation_week) AS INTEGER) AS position "
    "FROM (SELECT DISTINCT observation_week FROM fares) w",
    "select_weeks": _with(_selected(15, 1)) + "SELECT observation_week FROM selected",
    "filter_week": _with(_selected(15, 1))
    + f"SELECT file_name, line_no, {_FARE_COLS} FROM fares WHERE observation_week IN (SELECT observation_week FROM selected)",
    "rows_in_selected_weeks": _with(_selected(15, 2))
    + f"SELECT file_name, line_no, {_FARE_COLS} FROM fares WHERE observation_week IN (SELECT observation_week FROM selected)",
    "rows_per_week": _with() + "SELECT observation_week, CAST(count(*) AS BIGINT) AS rows FROM fares GROUP BY 1",
    "weeks_per_file": _with()
    + "SELECT r.file_name, f.delivered_at, r.observation_week, r.rows FROM (SELECT file_name, observation_week, "
    "CAST(count(*) AS BIGINT) AS rows FROM fares GROUP BY 1, 2) r LEFT JOIN feed_files f ON r.file_name = f.file_name",
    "weeks_changed_since": _with()
    + "SELECT observation_week, CAST(count(*) AS BIGINT) AS new_rows, min(f.delivered_at) AS first_delivered_at "
    "FROM fares r JOIN feed_files f ON r.file_name = f.file_name "
    "WHERE f.delivered_at > TIMESTAMPTZ '2026-06-01 00:00:00+00' GROUP BY observation_week",
    "index_routing": _with()
    + "SELECT file_name, line_no, observation_week, 'flight2-' || CAST(observation_week AS VARCHAR) AS index FROM fares",
    "conversion_urls": _with(_URLS) + "SELECT file_name, line_no, trip_price_avg, url FROM urls",
    "price_from_json": f"SELECT reply_id, {_price_of('body')} AS price "
    "FROM price_replies",
    "conversion_outcomes": "WITH " + _CALLS
    + " SELECT reply_id, ok AS conversion_ok, CASE WHEN ok THEN price ELSE -1.0 END AS trip_price_avg_2, "
    "CASE WHEN ok THEN NULL ELSE cause END AS conversion_error FROM outcome",
    "fetch_responses": _with(_URLS, _CALLS)
    + "SELECT u.file_name, u.line_no, u.url, c.status, coalesce(c.body, '') AS body, "
    "CASE WHEN c.url IS NULL THEN 'no reply' ELSE c.error END AS error "
    "FROM urls u LEFT JOIN (SELECT * FROM calls WHERE k = 1) c ON u.url = c.url",
    "convert_prices": _with(_URLS, _CALLS, _CONVERTED) + f"SELECT {_CONVERTED_COLS} FROM converted",
    "converted_rows": _with(_URLS, _CALLS, _CONVERTED) + f"SELECT {_CONVERTED_COLS} FROM converted WHERE conversion_ok",
    "failed_rows": _with(_URLS, _CALLS, _CONVERTED) + f"SELECT {_CONVERTED_COLS} FROM converted WHERE NOT conversion_ok",
    "recombine_outcomes": _with(_URLS, _CALLS, _CONVERTED) + f"SELECT {_CONVERTED_COLS} FROM converted",
    "week_outcome_summary": _with(_selected(15, 2), _URLS, _CALLS, _CONVERTED)
    + "SELECT observation_week, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE conversion_ok) AS BIGINT) "
    "AS converted, CAST(count(*) FILTER (WHERE NOT conversion_ok) AS BIGINT) AS failed FROM converted "
    "WHERE observation_week IN (SELECT observation_week FROM selected) GROUP BY observation_week",
    "route_price_history": _with()
    + "SELECT trip_origin_airport_id, trip_destination_airport_id, is_trip_one_way, searched_cabin_class, observation_week, "
    "CAST(sum(aggregation_count) AS BIGINT) AS observations, "
    "min(trip_price_min) FILTER (WHERE isfinite(trip_price_min)) AS price_min, "
    "max(trip_price_max) FILTER (WHERE isfinite(trip_price_max)) AS price_max, "
    "sum(trip_price_avg * aggregation_count) FILTER (WHERE isfinite(trip_price_avg)) "
    "/ sum(aggregation_count) FILTER (WHERE isfinite(trip_price_avg)) AS price_avg "
    "FROM fares WHERE aggregation_count >= 1 GROUP BY ALL",
    "conversion_error_causes": _with(_URLS, _CALLS, _CONVERTED)
    + "SELECT observation_week, conversion_error, CAST(count(*) AS BIGINT) AS rows FROM converted "
    "WHERE NOT conversion_ok GROUP BY 1, 2",
    "service_calls_needed": _with(_selected(15, 2), _URLS)
    + "SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT url) AS BIGINT) AS distinct_urls FROM urls "
    "WHERE observation_week IN (SELECT observation_week FROM selected)",
}


def _retry_sql(max_retries: int) -> str:
    """Retries: follow each URL's calls while the failure is retryable, up to the limit."""
    retryable = "(status IS NULL AND NOT regexp_matches(lower(coalesce(error, '')), '(timed out|unknown host|tls)'))"
    chain = (
        "chain AS (SELECT url, max(k) AS last_k FROM (SELECT o.url, o.k, "
        f"bool_and({retryable}) OVER (PARTITION BY o.url ORDER BY o.k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_retry "
        f"FROM outcome o WHERE o.k <= {max_retries + 1}) x WHERE k = 1 OR prev_retry GROUP BY url)"
    )
    return (
        _with(_URLS, _CALLS, chain)
        + "SELECT u.file_name, u.line_no, u.trip_price_avg, CASE WHEN o.ok THEN o.price ELSE -1.0 END AS trip_price_avg_2, "
        "coalesce(o.ok, false) AS conversion_ok, CASE WHEN o.url IS NULL THEN 'no_reply' WHEN o.ok THEN NULL ELSE o.cause END "
        "AS conversion_error, CAST(coalesce(o.k, 0) AS INTEGER) AS attempts FROM urls u "
        "LEFT JOIN chain c ON u.url = c.url LEFT JOIN outcome o ON o.url = c.url AND o.k = c.last_k"
    )


SQL["convert_with_retries"] = _retry_sql(2)

_LOADED = f"index, file_name, line_no, {_FARE_COLS}"
# Strict loads: the given feed holds broken lines, so they write and return nothing.
SQL["weekly_load"] = (
    _with(_selected(15, 1))
    + f"SELECT 'flight2-' || CAST(observation_week AS VARCHAR) AS {_LOADED} FROM fares "
    "WHERE observation_week IN (SELECT observation_week FROM selected) AND NOT EXISTS (SELECT 1 FROM malformed)"
)
SQL["weekly_load_quarantine"] = (
    _with(_selected(15, 1))
    + f"SELECT 'flight2-' || CAST(observation_week AS VARCHAR) AS {_LOADED} FROM fares "
    "WHERE observation_week IN (SELECT observation_week FROM selected)"
)
SQL["weekly_load_rerun"] = SQL["weekly_load_quarantine"]
SQL["single_index_load"] = (
    _with() + f"SELECT 'flight' AS {_LOADED} FROM fares WHERE NOT EXISTS (SELECT 1 FROM malformed)"
)
SQL["all_weeks_load"] = (
    _with() + f"SELECT 'flight-' || CAST(observation_week AS VARCHAR) AS {_LOADED} FROM fares "
    "WHERE NOT EXISTS (SELECT 1 FROM malformed)"
)
SQL["sink_weekly"] = (
    _with(_selected(15, 1)) + f"SELECT {_FARE_COLS} FROM fares WHERE observation_week IN (SELECT observation_week FROM selected)"
)
SQL["ingest_fares"] = SQL["decode_fares"]
SQL["incremental_ingest"] = SQL["decode_fares"]

_CONVERTED_LOAD = (
    _with(_selected(15, 2), _URLS, _CALLS, _CONVERTED)
    + "SELECT 'flight_price-' || CAST(f.observation_week AS VARCHAR) AS index, f.file_name, f.line_no, "
    + ", ".join(f"f.{c}" for c in FARE_COLUMNS if c != "trip_price_avg_2")
    + ", c.trip_price_avg_2, c.conversion_ok, c.conversion_error FROM fares f JOIN converted c "
    "ON f.file_name = c.file_name AND f.line_no = c.line_no "
    "WHERE f.observation_week IN (SELECT observation_week FROM selected)"
)
SQL["converted_load_resume"] = _CONVERTED_LOAD
SQL["converted_weekly_load"] = _CONVERTED_LOAD + " AND NOT EXISTS (SELECT 1 FROM malformed)"

# The same loads run again with more files: weeks that either run selects, from all files.
SQL["scheduled_converted_load"] = _CONVERTED_LOAD.replace(
    _selected(15, 2),
    "early AS (SELECT DISTINCT observation_week FROM fares WHERE file_name IN (SELECT file_name FROM feed_files "
    "WHERE delivered_at <= TIMESTAMPTZ '2026-06-01 00:00:00+00')), "
    "selected AS ((SELECT observation_week FROM early ORDER BY 1 DESC LIMIT 2 OFFSET 15) UNION "
    "(SELECT observation_week FROM (SELECT DISTINCT observation_week FROM fares) w ORDER BY 1 DESC LIMIT 2 OFFSET 15))",
)

SQL["convert_with_stored_replies"] = (
    _with(_URLS, _CALLS).rstrip()
    + ", timed AS (SELECT o.*, r.requested_at, r.requested_at > TIMESTAMPTZ '2026-06-01 00:00:00+00' AS later "
    "FROM outcome o JOIN price_replies r USING (reply_id)), "
    "kept AS (SELECT url, arg_max(price, (requested_at, reply_id)) AS price, max(requested_at) AS requested_at "
    "FROM timed WHERE ok AND NOT later GROUP BY url), "
    "fresh AS (SELECT url, price FROM kept WHERE requested_at > TIMESTAMPTZ '2026-05-02 00:00:00+00'), "
    "asked AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY requested_at, reply_id) AS nth "
    "FROM timed WHERE later) l WHERE nth = 1) "
    "SELECT u.file_name, u.line_no, u.trip_price_avg, "
    "CASE WHEN k.url IS NOT NULL THEN k.price WHEN a.ok THEN a.price ELSE -1.0 END AS trip_price_avg_2, "
    "k.url IS NOT NULL OR coalesce(a.ok, false) AS conversion_ok, "
    "CASE WHEN k.url IS NOT NULL OR a.ok THEN NULL WHEN a.url IS NULL THEN 'no_reply' ELSE a.cause END AS conversion_error, "
    "k.url IS NOT NULL AS reused FROM urls u LEFT JOIN fresh k ON u.url = k.url LEFT JOIN asked a ON u.url = a.url"
)

SQL["week_completeness"] = (
    _with()
    + "SELECT observation_week, weeks_late, CAST(rows AS BIGINT) AS rows, "
    "CAST(sum(rows) OVER (PARTITION BY observation_week ORDER BY weeks_late) AS BIGINT) AS rows_so_far, "
    "sum(rows) OVER (PARTITION BY observation_week ORDER BY weeks_late) / sum(rows) OVER (PARTITION BY observation_week) "
    "AS share_so_far FROM (SELECT observation_week, CAST((date_diff('day', DATE '2000-01-01', "
    "CAST(delivered_at AT TIME ZONE 'UTC' AS DATE)) + 1 - 3) // 7 + 1 - observation_week AS INTEGER) AS weeks_late, count(*) AS rows "
    "FROM fares JOIN feed_files USING (file_name) GROUP BY ALL) c"
)

_OBSERVATION = ", ".join(name for name, _ in FEED_FIELDS)
SQL["resent_observations"] = (
    _with()
    + "SELECT file_name, line_no, first_file_name, first_line_no FROM (SELECT file_name, line_no, row_number() OVER w AS nth, "
    "first_value(file_name) OVER w AS first_file_name, first_value(line_no) OVER w AS first_line_no "
    f"FROM fares JOIN feed_files USING (file_name) WINDOW w AS (PARTITION BY {_OBSERVATION} "
    "ORDER BY delivered_at, file_name, line_no)) o WHERE nth > 1"
)

_SAME_ROUTE = " AND ".join(
    f"a.{name} = b.{name}"
    for name in ("trip_origin_airport_id", "trip_destination_airport_id", "is_trip_one_way", "searched_cabin_class")
)
SQL["bargain_fares"] = (
    _with("finite AS (SELECT * FROM fares WHERE isfinite(trip_price_avg))")
    + "SELECT * FROM (SELECT a.file_name, a.line_no, a.observation_week, a.trip_price_avg, "
    "median(b.trip_price_avg) AS usual_price, CAST(count(*) AS BIGINT) AS compared_lines "
    f"FROM (SELECT DISTINCT * FROM finite) a JOIN finite b ON {_SAME_ROUTE} AND b.observation_week BETWEEN a.observation_week - 26 AND a.observation_week - 1 "
    "GROUP BY ALL) m WHERE compared_lines >= 5 AND trip_price_avg <= usual_price / 2"
)
