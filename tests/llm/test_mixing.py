import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fareweek.llm.mixing import leaf_budgets, mix
from tests.llm.texts import DOCS, odd_documents


def test_shortages_go_to_the_nearest_relatives(spark):
    leaves = spark.createDataFrame(
        [("web", "en", 1000.0), ("web", "de", 50.0), ("web", "fr", 1000.0), ("books", "en", 100.0), ("books", "de", 20.0)],
        "domain string, lang string, capacity double",
    )
    weights = {"domain": {"web": 1.0, "books": 1.0}, "lang": {"en": 2.0, "de": 1.0, "fr": 1.0}}
    got = {(r.domain, r.lang): r.budget for r in leaf_budgets(leaves, ["domain", "lang"], weights, 400).collect()}
    # Books hold 120 of their 200, so 80 more go to the web; there German lacks 20, which English and French share.
    want = {("books", "en"): 100, ("books", "de"): 20, ("web", "de"): 50, ("web", "en"): 230 * 2 / 3, ("web", "fr"): 230 / 3}
    assert got == pytest.approx(want)


def poured(leaves, depth, weights, budget):
    """Budgets by pouring again and again: what full children cannot take goes to those with room."""
    if not leaves or depth == len(next(iter(leaves))):
        return {leaf: min(budget, capacity) for leaf, capacity in leaves.items()}
    children = defaultdict(dict)
    for leaf, capacity in leaves.items():
        children[leaf[depth]][leaf] = capacity
    room, given, left = {child: sum(below.values()) for child, below in children.items()}, {}, min(budget, sum(leaves.values()))
    while room:
        per_weight = left / sum(weights[depth][child] for child in room)
        full = [child for child in room if room[child] <= per_weight * weights[depth][child]]
        given |= {child: room[child] if full else per_weight * weights[depth][child] for child in full or room}
        left -= sum(given[child] for child in full)
        room = {child: size for child, size in room.items() if full and child not in full}
    return {leaf: b for child, below in children.items() for leaf, b in poured(below, depth + 1, weights, given[child]).items()}


def test_budgets_equal_those_of_pouring(spark):
    pick = random.Random(8)
    levels = ["domain", "lang", "source"]
    weights = [{name: pick.choice([0.5, 1.0, 2.0, 5.0]) for name in "abcd"} for _ in levels]
    leaves = {tuple(pick.choice("abcd") for _ in levels): float(pick.choice([3, 40, 500, 6000])) for _ in range(45)}
    rows = spark.createDataFrame([(*leaf, capacity) for leaf, capacity in leaves.items()], "domain string, lang string, source string, capacity double")
    for share in (0.1, 0.6, 1.0):
        total = share * sum(leaves.values())
        got = leaf_budgets(rows, levels, dict(zip(levels, weights, strict=True)), total).collect()
        want = poured(leaves, 0, weights, total)
        assert sum(want.values()) == pytest.approx(total)
        assert {(r.domain, r.lang, r.source): r.budget for r in got} == pytest.approx(want, abs=1e-6)


@pytest.mark.parametrize("epochs", [1, 3])
def test_leaves_get_their_budgets_in_whole_documents(spark, epochs):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"),
        F.concat(F.lit("t"), "id").alias("text"),
        F.when(F.col("id") % 3 == 0, "small").otherwise("large").alias("source"),
        (F.col("id") % 7 + 1).alias("cost"),
    )
    args = dict(levels=["source"], weights={"source": {"small": 3.0, "large": 1.0}}, share=0.5, tokens="cost", epochs=epochs)
    rows = mix(docs, **args).collect()
    spent, seen = defaultdict(int), set()
    for r in rows:
        spent[r.source] += r.cost
        seen.add((r.doc_id, r.epoch))
    total = sum(i % 7 + 1 for i in range(6000))
    small = sum(i % 7 + 1 for i in range(0, 6000, 3))
    budget = {"small": min(epochs * small, 0.375 * total)}
    budget["large"] = 0.5 * total - budget["small"]
    assert len(seen) == len(rows)
    for source, amount in budget.items():
        assert amount - 8 <= spent[source] <= amount
    assert sorted(rows) == sorted(mix(docs.repartition(7), **args).collect())


def test_odd_rows(spark):
    docs = odd_documents(spark).withColumnRenamed("before", "epoch")
    everything = mix(docs, ["lang", "source"], {}, share=1.0)
    assert everything.columns == docs.columns and everything.count() == docs.count()
    assert mix(spark.createDataFrame([], DOCS), ["lang"], {}, share=0.5).count() == 0
