import random
import re

from pyspark.sql import functions as F

from fareweek.llm.quality import BASE, COUNTS, PROSE, judged, passing
from tests.llm.texts import DOCS, odd_documents, prose


def plain_counts(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
        "n_doubled_words": sum(a == b for a, b in zip(words, words[1:], strict=False)),
    }


def test_counts_match_plain_ones(spark):
    pick = random.Random(1)
    texts = [None, "", "\n \t", "a b c d e", "a b c d e a b c d e f a b c d e", "x " * 30, "#a $ | b\u00a0c\x1cd \n#a $ | b\u00a0c\x1cd \n\n"]
    texts += ["".join(pick.choice(["a", "b", "\U0001f600", " ", " ", "\n", "\x0b", "*"]) for _ in range(120)) for _ in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in judged(docs).collect():
        want = plain_counts(texts[row.doc_id])
        assert {name: row[name] for name in COUNTS} == want
        failed = want["n_words"] < 10 or 100 * want["n_repeat_words"] > 20 * want["n_words"]
        assert row.base_failed == failed and not (failed and row.kept)


def test_cascade_passes_what_is_kept(spark):
    junk = [" ".join(w + "***" for w in prose(i, 60).split()) for i in range(5)]
    doubled = " ".join(w for w in prose(9, 40).split() for _ in range(4))
    texts = [*(prose(i, 80) for i in range(20, 30)), *junk, doubled, "too short"]
    docs = spark.createDataFrame([(i, text, i) for i, text in enumerate(texts)], "doc_id long, text string, n_words long")
    kept = {row.doc_id for row in judged(docs).filter("kept").collect()}
    assert kept == set(range(10))
    some = judged(docs.withColumn("n_doubled_words", F.lit("own")), counts=["n_words", "n_repeat_words"])
    assert {row.doc_id for row in some.filter("kept").collect()} == kept
    assert some.columns == ["doc_id", "text", "n_words", "n_doubled_words", "n_repeat_words", "base_failed", "kept"]
    assert {row.n_doubled_words for row in some.collect()} == {"own"}
    assert sorted(passing(docs, PROSE + BASE).collect()) == sorted(docs.filter("doc_id < 10").collect())


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert judged(docs).count() == docs.count()
    assert passing(docs).columns == docs.columns
    empty = spark.createDataFrame([], DOCS)
    assert judged(empty).count() == 0 and passing(empty).count() == 0
