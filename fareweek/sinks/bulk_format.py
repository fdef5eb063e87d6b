"""``df.write.format("search_bulk")``: write documents to a search cluster as a Spark data source.

    spark.dataSource.register(SearchBulk)
    docs.write.format("search_bulk").mode("append").option("url", url).option("report_index", "loads").save()

The frame has ``index`` and ``document``, and ``doc_id`` where documents have ids. One write sends every
document once, in the requests that ``bulk`` makes, and fails if the cluster keeps refusing any.

When all tasks have ended, the writer leaves a report with the load's totals in ``report_index``: one document
whose id is the option ``load_id`` (a new one if unset) and whose ``state`` is ``complete``. A failed load leaves
the state ``failed`` with the totals of the tasks that did end; their documents stay in the cluster, so send the
load again under the same ids. A load without a report was stopped before it could end.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from fareweek.sinks.bulk import MAX_BYTES, MAX_DOCS, HttpTransport, Transport, deliver, request_items


class UnsupportedWriteError(ValueError):
    """The frame or the save mode does not fit what a search cluster can take."""


@dataclass
class Sent(WriterCommitMessage):
    """What one task, or all of them, sent."""

    documents: int = 0
    bytes: int = 0
    requests: int = 0
    refused_at_first: int = 0


class BulkWriter(DataSourceArrowWriter):
    def __init__(self, transport: Transport, options: dict[str, str]):
        self.transport = transport
        self.max_docs = int(options.get("max_docs", MAX_DOCS))
        self.max_bytes = int(options.get("max_bytes", MAX_BYTES))
        self.attempts = int(options.get("attempts", 4))
        self.pause = float(options.get("pause", 1.0))
        self.report_index = options.get("report_index")
        self.load_id = options.get("load_id") or uuid4().hex

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Sent:
        sent = Sent()
        for items in request_items(iterator, self.max_docs, self.max_bytes):
            _, refused = deliver(items, self.transport, self.attempts, self.pause)
            sent.documents += len(items)
            sent.bytes += sum(map(len, items))
            sent.requests += 1
            sent.refused_at_first += refused
        return sent

    def commit(self, messages: list[Sent | None]) -> None:
        self.report("complete", messages)

    def abort(self, messages: list[Sent | None]) -> None:
        self.report("failed", messages)

    def report(self, state: str, messages: list[Sent | None]) -> None:
        if self.report_index is None:
            return
        ended = [asdict(sent) for sent in messages if sent is not None]
        totals = {name: sum(sent[name] for sent in ended) for name in asdict(Sent())}
        row = {"index": self.report_index, "document": json.dumps({"state": state} | totals), "doc_id": self.load_id}
        for items in request_items([pa.RecordBatch.from_pylist([row])]):
            deliver(items, self.transport, self.attempts, self.pause)


class SearchBulk(DataSource):
    """The data source. Subclasses may reach the cluster in another way than by ``HttpTransport``."""

    @classmethod
    def name(cls) -> str:
        return "search_bulk"

    def transport(self) -> Transport:
        return HttpTransport(self.options["url"])

    def writer(self, schema: T.StructType, overwrite: bool) -> BulkWriter:
        if overwrite:
            raise UnsupportedWriteError("search_bulk replaces documents by their ids; write with mode('append')")
        missing = {"index", "document"} - set(schema.names)
        if missing:
            raise UnsupportedWriteError(f"search_bulk needs the columns {', '.join(sorted(missing))}")
        return BulkWriter(self.transport(), self.options)
