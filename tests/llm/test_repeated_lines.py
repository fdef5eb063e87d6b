import random

import pytest

from fareweek.llm.repeated_lines import without_repeated_runs
from tests.llm.texts import DOCS, odd_documents


def plain_removal(docs, min_words):
    """Compares every run of every document with all earlier places."""
    lines = [[(i, line) for i, line in enumerate(text.split("\n")) if line.strip()] for _, text in docs]
    removed = [set() for _ in docs]
    places = [(d, i) for d in range(len(docs)) for i in range(len(lines[d]))]
    for n, (d, i) in enumerate(places):
        for e, j in places[:n]:
            length = 0
            while i + length < len(lines[d]) and j + length < len(lines[e]) and lines[d][i + length][1] == lines[e][j + length][1]:
                length += 1
            run = lines[d][i : i + length]
            if sum(len(line.split()) for _, line in run) >= min_words:
                removed[d] |= {number for number, _ in run}
    return {doc_id: "\n".join(x for i, x in enumerate(text.split("\n")) if i not in removed[d]) for d, (doc_id, text) in enumerate(docs)}


@pytest.mark.parametrize("seed", range(3))
def test_matches_comparing_all_runs(spark, seed):
    pick = random.Random(seed)
    pool = ["a", "b c", "d e f", "g  h", "", "i j k l m n", " "]
    docs = [(i, "\n".join(pick.choice(pool) for _ in range(pick.randint(1, 14)))) for i in range(12)]
    got = without_repeated_runs(spark.createDataFrame(docs, "doc_id long, text string"), min_words=6)
    assert {d.doc_id: d.text for d in got.collect()} == plain_removal(docs, 6)


def test_passage_stays_in_its_first_document_only(spark):
    passage = "\n".join(" ".join(f"w{i}x{j}" for j in range(20)) for i in range(3))
    docs = [(i, f"own line {i}\n{passage}\nshared short line") for i in range(40)]
    got = {d.doc_id: (d.text, d.lines_removed) for d in without_repeated_runs(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got[0] == (docs[0][1], 0)
    assert all(got[i] == (f"own line {i}", 4) for i in range(1, 40))


def test_equal_rows_count_as_one_document(spark):
    passage = "\n".join(f"short line {i}" for i in range(30))
    docs = [(1, f"first\n{passage}"), (2, f"second\n{passage}"), (2, f"second\n{passage}"), (3, f"third\n{passage}")]
    got = without_repeated_runs(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted(d.text for d in got) == sorted([docs[0][1], "second", "second", "third"])


def test_odd_rows(spark):
    docs = odd_documents(spark).withColumnRenamed("before", "lines_removed")
    got = without_repeated_runs(docs).collect()
    assert len(got) == docs.count()
    texts = {d.doc_id: d.text for d in got if d.doc_id in (0, 1, 2, 4, 6)}
    assert texts == {d.doc_id: d.text for d in docs.collect() if d.doc_id in (0, 1, 2, 4, 6)}
    assert without_repeated_runs(spark.createDataFrame([], DOCS)).count() == 0
