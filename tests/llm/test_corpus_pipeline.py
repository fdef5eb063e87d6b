import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import STAGES
from tests.llm.texts import prose

SCHEMA = "doc_id long, text string, lang string, source string"
PASSAGE = "\n".join(prose(100 + i, 12) for i in range(6))


def _texts():
    """Made-up documents: clean ones, copies of the first, a passage in three, and junk."""
    clean = {i: prose(i, 120) for i in range(20)}
    copies = {20: clean[0], 21: clean[0]}
    shared = {30 + i: prose(30 + i, 60) + "\n" + PASSAGE + "\n" + prose(40 + i, 60) for i in range(3)}
    junk = {50: None, 51: "", 52: "too short", 53: "buy now cheap pills here " * 30}
    return clean | copies | shared | junk


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "en" if i % 2 else None, "web" if i % 3 else "books") for i, text in _texts().items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def _apply(spark, name, docs):
    return dict(STAGES)[name](spark, docs, "")


def _by_id(docs):
    return {row.doc_id: row.text for row in docs.collect()}


def test_quality_rules_drop_junk_alone(spark, documents):
    kept = _apply(spark, "quality rules", documents)
    assert kept.columns == documents.columns
    assert _by_id(kept) == {i: text for i, text in _texts().items() if i < 50}


def test_line_dedup_cuts_later_copies(spark, documents):
    docs = documents.filter("doc_id between 1 and 19 or doc_id between 30 and 32").withColumn("n_chars", F.length("text"))
    left = _apply(spark, "line dedup", docs)
    assert left.columns == docs.columns
    assert left.filter("n_chars <> length(text)").count() == 0
    cut = {i: text.replace(PASSAGE + "\n", "") if i > 30 else text for i, text in _by_id(docs).items()}
    assert _by_id(left) == cut


def test_near_dedup_keeps_one_of_each_group(spark, documents):
    left = _by_id(_apply(spark, "SimHash near-dedup", documents.filter("doc_id < 30")))
    assert len(left.keys() & {0, 20, 21}) == 1
    assert left.keys() - {0, 20, 21} == set(range(1, 20))


def test_mixing_takes_whole_documents_once(spark, documents):
    docs = documents.filter("doc_id < 20")
    mixed = _apply(spark, "mixing sources to target weights", docs)
    found = _by_id(mixed)
    assert mixed.columns == docs.columns and mixed.count() == len(found)
    assert 0 < len(found) < 20 and found.items() <= _by_id(docs).items()


def test_whole_run_packs_what_is_left(spark, documents, scratch):
    documents.write.parquet(scratch + "/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {p.doc_id for p in pieces} <= set(range(40))
    for doc_id in {p.doc_id for p in pieces}:
        own = sorted((p.start, p.length, p.doc_tokens) for p in pieces if p.doc_id == doc_id)
        assert sum(length for _, length, _ in own) == own[0][2]
    for sequence in {p.sequence_id for p in pieces}:
        end = 0
        for offset, length in sorted((p.offset, p.length) for p in pieces if p.sequence_id == sequence):
            assert offset == end
            end += length
        assert end <= 2048


def test_empty_table(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(scratch + "/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
