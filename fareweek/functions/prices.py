"""Price-service expressions: request URLs, reply parsing and outcome tagging."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareweek.functions.fields import as_double

DEFAULT_SERVICE_URL = "http://fx.example.test/convert"

# Reply bodies are read strictly: no single quotes, no NaN/Infinity tokens.
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def price_text(price: Column | str) -> Column:
    """A double as the JVM prints it: shortest round-trip digits with at least one decimal,
    scientific notation at or above 10^7 and below 10^-3, and NaN / Infinity spelled so."""
    p = F.col(price) if isinstance(price, str) else price
    return p.cast("string")


def conversion_url(price: Column | str, base_url: str = DEFAULT_SERVICE_URL) -> Column:
    """The request URL for a price: ``<base>?price=<price text>``, nothing escaped."""
    return F.concat(F.lit(base_url), F.lit("?price="), price_text(price))


def price_from_json(body: Column | str) -> Column:
    """The converted price in a reply body, or null when the body is unusable.

    Accepted: a single JSON object (white space around it aside) whose top-level ``price`` is a
    number, or a string that spells one by the feed's rules for prices. The last ``price`` key
    wins. Everything else (not JSON, text after the object, a list, no price, null, booleans,
    objects, other strings) gives null.

    ``from_json`` stops after the first object, so the body is also read as the only element of a
    list and as a value between two others: a text that fits both places is one object and no more.
    """
    b = F.btrim(F.col(body) if isinstance(body, str) else body, F.lit(" \t\n\r\f\x0b"))
    alone = F.json_array_length(F.concat(F.lit("["), b, F.lit("]"))) == 1
    around = F.from_json(F.concat(F.lit('{"body":'), b, F.lit(',"end":1}')), "body STRING, end INT", _JSON_OPTIONS)
    raw = F.from_json(b, "price STRING", _JSON_OPTIONS).getField("price")
    return F.when(b.startswith("{") & alone & around.getField("end").isNotNull(), as_double(raw))


def outcome_error(status: Column, price: Column) -> Column:
    """Why a call failed: transport (no reply), status (non-2xx) or body (no usable price)."""
    return (
        F.when(status.isNull(), F.lit("transport"))
        .when((status < 200) | (status > 299), F.lit("status"))
        .when(price.isNull(), F.lit("body"))
    )
