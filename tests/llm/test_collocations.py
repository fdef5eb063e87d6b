import random
import re
from collections import Counter

import pytest

from fareweek.llm import collocations as module
from fareweek.llm.collocations import collocations
from tests.llm.texts import DOCS, odd_documents


def expected(docs, least, longest, most):
    """The same phrases by counting all of them in Python."""
    counts = {}
    for d in docs:
        own = counts.setdefault("und" if d.lang is None else d.lang, Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), d.text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            own.update(tuple(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        frequent = {p: c for p, c in f.items() if c >= least and len(p) > 1}
        inside = {(q, c) for p, c in frequent.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if (q := p[i:j]) != p}
        found = []
        for p, a in frequent.items():
            if (p, a) not in inside:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:most], 1)]
    return sorted(out)


def made_up(spark, rows):
    """Texts with a few fixed phrases among common and rare words, made up for the test."""
    pick = random.Random(8)
    fixed = ["New York", "on the other hand", "é à la carte menu du", "a a a a a a", "as soon as"]
    common = "the of And to in is it é über the the".split()

    def text():
        parts = [pick.choice([pick.choice(fixed), pick.choice(common), pick.choice(common), f"w{pick.randint(0, 300)}"]) for _ in range(pick.randint(0, 60))]
        return "".join(p + pick.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ", "]) for p in parts)

    made = [(i, text(), pick.choice(["en", "en", "en", "de", "und", None]), None, 0) for i in range(rows)]
    return spark.createDataFrame(made, DOCS).union(odd_documents(spark))


@pytest.mark.parametrize("shard_words, table_bits", [(1_000_000, 27), (500, 6)])
def test_phrases_are_those_of_counting_all(spark, shard_words, table_bits):
    docs = made_up(spark, 700).repartition(4)
    for least, longest, most in ((10, 5, 2000), (4, 3, 20)):
        got = sorted(tuple(r) for r in collocations(docs, least, longest, most, shard_words, table_bits).collect())
        assert got == expected(docs.collect(), least, longest, most)
        assert any(len(r[2].split()) == longest for r in got)


def test_empty_and_wordless_tables(spark):
    assert collocations(spark.createDataFrame([], DOCS), 1).count() == 0
    assert collocations(spark.createDataFrame([(1, None, None, None, 1), (2, " \n", "en", None, 1)], DOCS), 1).count() == 0


def test_scores_beyond_64_bits_are_exact(spark, monkeypatch):
    def counts(docs, lengths, shard_words, common=None):
        rows = {1: [("en", "a", 3 * 10**17), ("en", "b", 10**17 + 7)], 2: [("en", "a b", 10**17 + 1)], 3: []}[lengths[0]]
        return spark.createDataFrame(rows, "lang string, phrase string, f long")

    monkeypatch.setattr(module, "phrase_counts", counts)
    row = collocations(None).first()
    assert row["score"] == 1000 * (10**17 + 1) * (4 * 10**17 + 7) // (3 * 10**17 * (10**17 + 7))
