from collections import Counter

from fareweek.llm.token_shards import read_token_shards, write_token_shards
from tests.llm.test_packing import expected_ids, unpacked
from tests.llm.texts import DOCS, odd_documents, prose, tokenizer_path


def test_round_trip_in_order_of_ids(spark, scratch):
    docs = odd_documents(spark)
    write_token_shards(docs, f"{scratch}/odd", tokenizer_path(), end_id=2, block_docs=4)
    back = sorted(read_token_shards(spark, f"{scratch}/odd").collect(), key=lambda d: d.start)
    assert Counter((d.doc_id, unpacked(d.ids)) for d in back) == Counter((d.doc_id, expected_ids(d.text, 2)) for d in docs.collect())
    ids = [d.doc_id for d in back]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])
    start = 0
    for d in back:
        assert (d.start, d.n_tokens) == (start, len(d.ids) // 4)
        start += d.n_tokens


def test_single_documents_with_a_trained_dictionary(spark, scratch):
    docs = spark.createDataFrame([(i, prose(i, 120)) for i in range(300)], "doc_id long, text string")
    write_token_shards(docs, f"{scratch}/many", tokenizer_path(), block_docs=16)
    assert len(spark.read.parquet(f"{scratch}/many/dictionary").first()["data"]) > 0
    everything = {d.doc_id: (d.start, d.ids) for d in read_token_shards(spark, f"{scratch}/many").collect()}
    some = {d.doc_id: (d.start, d.ids) for d in read_token_shards(spark, f"{scratch}/many", [7, 250, 999]).collect()}
    assert some == {i: everything[i] for i in (7, 250)}


def test_empty_table(spark, scratch):
    write_token_shards(spark.createDataFrame([], DOCS), f"{scratch}/none", tokenizer_path())
    assert read_token_shards(spark, f"{scratch}/none").count() == 0
