import datetime as dt
import math

import pytest

from fareweek.functions.prices import conversion_url, price_from_json
from fareweek.operators.enrich import call_outcomes, convert_prices, url_calls

REPLY_SCHEMA = "reply_id long, requested_at timestamp, url string, status int, body string, error string"


@pytest.mark.parametrize(
    "body, price",
    [
        ('{"price":12.5}', 12.5),
        ('{"price":12}', 12.0),
        ('{"price":-1.0}', -1.0),
        ('{"price":"12.5"}', 12.5),
        ('  {"currency": "EUR", "price": 444.11, "as_of": "2026-02-08"} ', 444.11),
        ('{"price":1,"price":2}', 2.0),
        ('{"price":null}', None),
        ('{"price":true}', None),
        ('{"x":1}', None),
        ('[{"price":1}]', None),
        ("oops", None),
        ("", None),
        (None, None),
        ("{'price':3}", None),
        ('{"price":{"a":1}}', None),
        ('{"price":"cheap"}', None),
        ('{"price":"1e2"}', 100.0),
        ('{"price":" 7 "}', 7.0),
        ('{"price":"1,5"}', None),
        ('\t{"price":1.5}\r\n', 1.5),
        ('{"price":1.5} junk}', None),
        ('{"price":1.5}{"x":2}', None),
        ('{"price":1.5},{"x":2}', None),
        ('{"price":1.5},"x":{}', None),
        ('{"price":1\n2}', None),
        ('{"price":1,\n"x":2}', 1.0),
        ("<html><body>Service Unavailable</body></html>", None),
    ],
)
def test_price_from_json(spark, body, price):
    df = spark.createDataFrame([(body,)], "body string")
    assert df.select(price_from_json("body").alias("p")).first()["p"] == price


@pytest.mark.parametrize(
    "price, text",
    [(213.0, "213.0"), (571.01, "571.01"), (-0.5, "-0.5"), (1e7, "1.0E7"), (1e-4, "1.0E-4"),
     (9999999.99, "9999999.99"), (float("nan"), "NaN"), (float("inf"), "Infinity")],
)
def test_conversion_url(spark, price, text):
    df = spark.createDataFrame([(price,)], "p double")
    url = df.select(conversion_url("p", "http://svc/convert").alias("u")).first()["u"]
    assert url == "http://svc/convert?price=" + text


def _at(minutes):
    return dt.datetime(2026, 1, 1) + dt.timedelta(minutes=minutes)


@pytest.mark.parametrize(
    "status, body, ok, price, cause",
    [
        (200, '{"price":12.5}', True, 12.5, None),
        (200, '{"price":-1.0}', True, -1.0, None),
        (200, '{"price":null}', False, -1.0, "body"),
        (500, '{"price":12.5}', False, -1.0, "status"),
        (None, None, False, -1.0, "transport"),
        (204, "", False, -1.0, "body"),
    ],
)
def test_call_outcomes(spark, status, body, ok, price, cause):
    df = spark.createDataFrame([(1, _at(0), "u", status, body, None)], REPLY_SCHEMA)
    r = call_outcomes(df).first()
    assert (r["conversion_ok"], r["trip_price_avg_2"], r["conversion_error"]) == (ok, price, cause)


def _brute_force(calls_by_url, url, max_retries):
    calls = sorted(calls_by_url.get(url, []), key=lambda c: (c[1], c[0]))
    if not calls:
        return None, 0
    k = 0
    while True:
        call = calls[k]
        retryable = call[3] is None and not any(
            s in (call[5] or "").lower() for s in ("timed out", "unknown host", "tls")
        )
        if retryable and k < max_retries and k + 1 < len(calls):
            k += 1
            continue
        return call, k + 1


def test_retries_follow_the_call_log(spark):
    # Made-up call log: resets are retryable, timeouts and TLS failures are not; ties on time.
    replies = [
        (1, _at(0), "a", None, None, "connection reset by peer"),
        (2, _at(1), "a", None, None, "connection reset by peer"),
        (3, _at(2), "a", 200, '{"price": 1.5}', None),
        (4, _at(0), "b", None, None, "read timed out"),
        (5, _at(1), "b", 200, '{"price": 2.5}', None),
        (6, _at(0), "c", None, None, "connection reset by peer"),
        (8, _at(5), "d", None, None, "TLS handshake failed"),
        (7, _at(5), "d", None, None, "connection reset by peer"),
        (9, _at(6), "d", 200, '{"price": 4}', None),
        (10, _at(0), "e", 503, "oops", None),
        (11, _at(1), "e", 200, '{"price": 5}', None),
    ]
    df = spark.createDataFrame(replies, REPLY_SCHEMA)
    by_url = {}
    for r in replies:
        by_url.setdefault(r[2], []).append(r)
    for retries in (0, 1, 2, 3):
        got = {r["url"]: (r["reply_id"], r["attempts"]) for r in url_calls(df, retries).collect()}
        for url in by_url:
            call, attempts = _brute_force(by_url, url, retries)
            assert got[url] == (call[0], attempts), (url, retries)


def test_convert_prices_keeps_every_row(spark):
    fares = spark.createDataFrame(
        [("f", 1, 1.0, 9), ("f", 2, 1.0, 9), ("f", 3, 2.0, 9), ("f", 4, float("nan"), 9)],
        "file_name string, line_no int, trip_price_avg double, observation_week int",
    )
    replies = spark.createDataFrame(
        [(1, _at(0), "http://fx.example.test/convert?price=1.0", 200, '{"price": 0.9}', None),
         (2, _at(0), "http://fx.example.test/convert?price=2.0", 502, '{"price": 1.8}', None)],
        REPLY_SCHEMA,
    )
    out = {r["line_no"]: r for r in convert_prices(fares, replies).collect()}
    assert len(out) == 4
    assert (out[1]["trip_price_avg_2"], out[1]["conversion_ok"]) == (0.9, True)
    assert out[2]["trip_price_avg_2"] == 0.9
    assert (out[3]["trip_price_avg_2"], out[3]["conversion_error"]) == (-1.0, "status")
    assert (out[4]["conversion_error"], out[4]["attempts"]) == ("no_reply", 0)
    assert math.isnan(out[4]["trip_price_avg"])
