import json
import os
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from fareweek.sinks.bulk_format import SearchBulk


class FileCluster:
    """A made-up cluster that keeps each request as a file, and refuses those for the index "closed"."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, body):
        if b'"closed"' in body:
            return 503, "closed"
        with open(os.path.join(self.folder, uuid4().hex), "wb") as out:
            out.write(body)
        return 200, '{"errors": false, "items": []}'


class FileSearch(SearchBulk):
    @classmethod
    def name(cls):
        return "file_search"

    def transport(self):
        return FileCluster(self.options["url"])


def _write(docs, folder, **options):
    docs.sparkSession.dataSource.register(FileSearch)
    docs.write.format("file_search").mode("append").options(url=folder, pause=0, report_index="loads", load_id="a", **options).save()


def _kept(folder):
    """(index, id, document) of everything that the cluster holds."""
    lines = [line for name in os.listdir(folder) for line in open(os.path.join(folder, name)).read().splitlines()]
    actions = [json.loads(line)["index"] for line in lines[::2]]
    return [(a["_index"], a.get("_id"), json.loads(document)) for a, document in zip(actions, lines[1::2])]


def _docs(spark, rows, index):
    document = F.to_json(F.struct(F.col("id").alias("n"), F.lit("é").alias("text")))
    return spark.range(rows, numPartitions=3).select(index.alias("index"), document.alias("document"), F.col("id").cast("string").alias("doc_id"))


def test_each_document_is_sent_once_and_totals_are_reported(spark, scratch):
    _write(_docs(spark, 2500, F.lit("fares")), scratch, max_docs=400)
    kept = _kept(scratch)
    assert sorted((int(i), d["n"], d["text"]) for index, i, d in kept if index == "fares") == [(n, n, "é") for n in range(2500)]
    [(load, report)] = [(i, d) for index, i, d in kept if index == "loads"]
    assert load == "a" and report["state"] == "complete"
    assert (report["documents"], report["requests"], report["refused_at_first"]) == (2500, 9, 0)
    assert report["bytes"] == sum(os.path.getsize(os.path.join(scratch, f)) for f in os.listdir(scratch)) - _report_size(scratch)


def _report_size(folder):
    sizes = [os.path.getsize(os.path.join(folder, f)) for f in os.listdir(folder) if '"loads"' in open(os.path.join(folder, f)).readline()]
    assert len(sizes) == 1
    return sizes[0]


def test_a_refused_document_fails_the_load(spark, scratch):
    with pytest.raises(Exception, match="refused 2 times, last with status 503"):
        _write(_docs(spark, 30, F.when(F.col("id") == 29, "closed").otherwise("fares")), scratch, attempts=2)
    assert [d["state"] for index, _, d in _kept(scratch) if index == "loads"] == ["failed"]


def test_documents_without_ids_and_an_empty_frame(spark, scratch):
    _write(_docs(spark, 3, F.lit("fares")).drop("doc_id").filter("document like '%1%'"), scratch)
    assert [(i, d["n"]) for index, i, d in _kept(scratch) if index == "fares"] == [(None, 1)]
    _write(_docs(spark, 3, F.lit("fares")).limit(0), scratch)
    assert sorted(d["documents"] for index, _, d in _kept(scratch) if index == "loads") == [0, 1]


def test_frames_and_modes_that_do_not_fit_are_refused(spark, scratch):
    docs = _docs(spark, 3, F.lit("fares"))
    with pytest.raises(Exception, match="needs the columns index"):
        _write(docs.drop("index"), scratch)
    with pytest.raises(Exception, match="replaces documents by their ids"):
        docs.write.format("file_search").mode("overwrite").option("url", scratch).save()
    assert _kept(scratch) == []
