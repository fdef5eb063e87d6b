"""Search documents: index names, JSON documents and stable document ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareweek.schema import FARE_COLUMNS, SOURCE_COLUMNS, WEEK, fare_schema

PLAIN_PREFIX = "flight2"
CONVERTED_PREFIX = "flight_price"
ALL_WEEKS_PREFIX = "flight"


def index_name(prefix: str, week: Column | str = WEEK) -> Column:
    """``<prefix>-<week>``, the week in plain decimal (a minus sign for negative weeks)."""
    w = F.col(week) if isinstance(week, str) else week
    return F.concat(F.lit(prefix + "-"), w.cast("string"))


def fare_document() -> Column:
    """The 31 fare columns as one JSON object; missing optional values are explicit nulls."""
    return F.to_json(F.struct(*FARE_COLUMNS), {"ignoreNullFields": "false"})


def document_id() -> Column:
    """A stable id of the source line: same file and line give the same id in every run, and
    equal lines at different positions stay different documents."""
    return F.sha2(F.concat_ws("\t", F.col("file_name"), F.col("line_no").cast("string")), 256)


def line_id() -> Column:
    """The source line itself as an id, ``<line_no>:<file_name>``; ``lines_of_ids`` reads it back."""
    return F.concat(F.col("line_no").cast("string"), F.lit(":"), F.col("file_name"))


def lines_of_ids(docs: DataFrame) -> DataFrame:
    """Documents with the ``file_name`` and ``line_no`` that their ``line_id`` names, in its place."""
    parts = F.split("doc_id", ":", 2)
    return docs.withColumns({"file_name": parts[1], "line_no": parts[0].cast("int")}).drop("doc_id")


def index_documents(fares: DataFrame, index: Column, extra: list[str] | None = None) -> DataFrame:
    """index, doc_id, file_name, line_no, document (+ ``extra`` columns kept beside the document)."""
    return fares.select(
        index.alias("index"),
        document_id().alias("doc_id"),
        *SOURCE_COLUMNS,
        fare_document().alias("document"),
        *(extra or []),
    )


def parse_documents(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Read documents back into the 31 typed fare columns."""
    parsed = F.from_json("document", fare_schema(), {"allowNonNumericNumbers": "true"})
    return docs.select(*(keep or []), parsed.alias("_doc")).select(*(keep or []), "_doc.*")
