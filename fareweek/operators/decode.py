"""Decode raw feed lines into typed fare observations.

``parse_lines`` does the work in JVM expressions. One pattern over the whole line recognises nearly
every valid line at once; only lines that it does not match are looked at field by field, by the
JVM's number syntax, to find the first broken field. ``decode_fares`` and ``malformed_rows`` are two
filters over that one parse, so every line lands in exactly one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareweek.functions.fields import (
    double_field_ok,
    int_field_ok,
    observation_week,
    optional_field_ok,
    split_fields,
)
from fareweek.schema import (
    CONVERTED_PRICE,
    FARE_COLUMNS,
    FEED_COLUMNS,
    FEED_FIELDS,
    FIELD_COUNT,
    OPTIONAL_COLUMNS,
    QUARANTINE_COLUMNS,
    SOURCE_COLUMNS,
    WEEK,
)
from fareweek.session import stored

_FIELDS = "_fields"

# The usual spelling of each field kind. Whatever matches is valid; rarer valid spellings (integers
# of ten digits, hexadecimal prices) do not match and are checked field by field.
_USUAL = {
    "int": r"[+-]?[0-9]{1,9}+",
    "opt": r"(?:[+-]?[0-9]{1,9}+)?+",
    "double": r"[+-]?[0-9]++(?:\.[0-9]*+)?+(?:[eE][+-]?[0-9]++)?+",
    "text": r"[^\t]*+",
}
USUAL_LINE = "^" + r"\t".join(_USUAL[kind] for _, kind in FEED_FIELDS) + r"(?:\t|\z)"


def _typed(text: Column, kind: str) -> Column:
    """The value of a valid field. Casting an empty text would be slow: it raises an error inside."""
    if kind == "opt":
        return F.when(text != "", text.try_cast("int"))
    return text if kind == "text" else text.try_cast(kind)


def _first_broken(fields: Column) -> Column:
    """Position of the first field that its kind's syntax rejects, or null."""
    kinds = F.array(*[F.lit(kind) for _, kind in FEED_FIELDS])

    def broken(text: Column, kind: Column) -> Column:
        return (
            F.when(kind == "int", ~int_field_ok(text))
            .when(kind == "opt", ~optional_field_ok(text))
            .when(kind == "double", ~double_field_ok(text))
            .otherwise(F.lit(False))
        )

    found = F.array_position(F.zip_with(fields, kinds, broken), F.lit(True)).cast("int")
    return F.when(found > 0, found - 1)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``file_name, line_no, value`` lines into one wide row per line.

    Output columns: the source columns, ``value``, ``field_count``, ``error_field`` (null when the
    line has fewer than 29 fields or none is broken), ``is_valid`` and the 31 fare columns, which
    have no meaning in invalid lines. Extra columns of ``lines`` are dropped.

    The one-element ``inline`` is an optimizer barrier: without it, the split would be copied into
    every field's expression and into each filter on ``is_valid``.
    """
    fields = F.col(_FIELDS)
    enough = F.col("field_count") >= FIELD_COUNT
    checked = (
        lines.select(*SOURCE_COLUMNS, "value", split_fields("value").alias(_FIELDS))
        .select("*", F.size(fields).alias("field_count"), F.col("value").rlike(USUAL_LINE).alias("_usual"))
        .select("*", F.when(~F.col("_usual") & enough, _first_broken(fields)).alias("error_field"))
        .withColumn("is_valid", F.col("_usual") | (enough & F.col("error_field").isNull()))
        .drop("_usual")
    )
    once = checked.select(F.inline(F.array(F.struct(*checked.columns))))
    return once.select(
        *SOURCE_COLUMNS, "value", "field_count", "error_field", "is_valid",
        *[_typed(F.get(fields, pos), kind).alias(name) for pos, (name, kind) in enumerate(FEED_FIELDS)],
    ).select("*", observation_week(FEED_COLUMNS[0]).alias(WEEK), F.lit(0.0).alias(CONVERTED_PRICE))


def stage_lines(lines: DataFrame) -> DataFrame:
    """``parse_lines`` done once: its rows stored in the shared folder and read back.

    Validation, week counts and all writes of a load then read columns instead of decoding lines again.
    The text is kept of invalid lines only. Rows lie in order of their week within each file, so
    reading some weeks skips most of the table.
    """
    parsed = parse_lines(lines).withColumn("value", F.when(~F.col("is_valid"), F.col("value")))
    return stored(parsed.sortWithinPartitions("is_valid", WEEK), "decoded")


def decode_fares(lines: DataFrame) -> DataFrame:
    """Valid lines as typed fares: file_name, line_no and the 31 fare columns."""
    return decoded_from(parse_lines(lines))


def decoded_from(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("is_valid")).select(*SOURCE_COLUMNS, *FARE_COLUMNS)


def malformed_rows(lines: DataFrame) -> DataFrame:
    """Lines that cannot be decoded, with their field count and first broken field position."""
    return malformed_from(parse_lines(lines))


def malformed_from(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("is_valid")).select(*QUARANTINE_COLUMNS)


def optional_fields(fares: DataFrame) -> DataFrame:
    """The ten optional integers of decoded fares (null exactly where the field was empty)."""
    return fares.select(*SOURCE_COLUMNS, *OPTIONAL_COLUMNS)


def nulls_as_na(fares: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Optional integers as text, with the marker ``n/a`` where a value is missing."""
    cols = columns or OPTIONAL_COLUMNS
    return fares.select(
        *SOURCE_COLUMNS,
        *[F.coalesce(F.col(c).cast("string"), F.lit("n/a")).alias(c) for c in cols],
    )
