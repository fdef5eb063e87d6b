import json
import math
import os

from fareweek.operators.documents import line_id, lines_of_ids
from fareweek.plans import catalog
from fareweek.schema import FARE_COLUMNS


def test_documents_hold_the_31_columns_with_explicit_nulls(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    fares = {(r["file_name"], r["line_no"]): r for r in catalog.decoded_fares(spark, folder).collect()}
    docs = catalog.json_documents(spark, folder).collect()
    assert len(docs) == len(fares)
    for d in docs:
        doc = json.loads(d["document"])
        assert list(doc) == FARE_COLUMNS
        fare = fares[(d["file_name"], d["line_no"])]
        for c in FARE_COLUMNS:
            a, b = doc[c], fare[c]
            assert a == b or (isinstance(b, float) and math.isnan(b)), c


def test_document_ids_are_stable_and_distinct(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    first = {(r["file_name"], r["line_no"]): r["doc_id"] for r in catalog.documents_with_ids(spark, folder).collect()}
    second = {(r["file_name"], r["line_no"]): r["doc_id"] for r in catalog.documents_with_ids(spark, folder).collect()}
    assert first == second
    assert len(set(first.values())) == len(first)


def test_approx_distinct_urls_within_bound(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    exact = catalog.conversion_urls(spark, folder).select("url").distinct().count()
    approx = catalog.approx_service_calls(spark, folder).first()["approx_distinct_urls"]
    assert abs(approx - exact) <= 0.05 * exact


def test_line_ids_lead_back_to_their_lines(spark):
    lines = [("feed/a.gz", 1), ("feed/a.gz", 11), ("1:feed/b c:2.gz", 1), ("", 3)]
    docs = spark.createDataFrame(lines, "file_name string, line_no int").select(line_id().alias("doc_id"))
    assert docs.distinct().count() == len(lines)
    assert [tuple(r) for r in lines_of_ids(docs).select("file_name", "line_no").collect()] == lines
