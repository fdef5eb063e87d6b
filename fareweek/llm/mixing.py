"""Mixing documents to target weights over a tree of domains, languages and sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareweek.session import stored

#: Steps in which a leaf's seeded order is first added up.
STEPS = 4096


def shared_out(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Add ``budget``: each parent's ``parent_budget`` shared among its children by ``weight``.

    A child gets no more than its ``capacity``; what it cannot use goes to its siblings by their
    weights. Children are taken in order of capacity per weight: those before the point where the
    rest could all be filled evenly get their capacity, the others an equal amount per weight.
    """
    family = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
    before = family.orderBy(F.col("capacity") / F.col("weight"), "node").rowsBetween(Window.unboundedPreceding, -1)
    left_budget = F.col("parent_budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0))
    left_weight = F.sum("weight").over(family) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rate = left_budget / left_weight
    leveled = nodes.withColumn("rate", rate).withColumn("full", F.col("capacity") <= F.col("rate") * F.col("weight"))
    even = F.min(F.when(~F.col("full"), F.struct(F.col("capacity") / F.col("weight"), "node", "rate"))).over(family)["rate"]
    share = F.when(even.isNull(), F.col("capacity")).otherwise(F.least("capacity", even * F.col("weight")))
    return leveled.withColumn("budget", F.greatest(F.lit(0.0), share)).drop("rate", "full")


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], total: float) -> DataFrame:
    """``budget`` in tokens for each leaf of ``leaves`` (the ``levels`` and ``capacity``).

    The total goes down the tree level by level. A node never gets more than the leaves below it
    hold, so a shortage is made up by the nearest relatives first. ``weights`` has a weight per
    value of a level; values without one weigh 1. Weights must be positive.
    """
    above = leaves.agg(F.least(F.lit(float(total)), F.sum("capacity").cast("double")).alias("parent_budget"))
    for depth, level in enumerate(levels):
        parents = levels[:depth]
        nodes = leaves.groupBy(*levels[: depth + 1]).agg(F.sum("capacity").cast("double").alias("capacity"))
        known = weights.get(level)
        weight = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])[F.col(level)] if known else F.lit(None)
        nodes = nodes.withColumns({"weight": F.coalesce(weight.cast("double"), F.lit(1.0)), "node": F.col(level)})
        nodes = nodes.join(above, parents) if parents else nodes.withColumn("parent_budget", F.lit(above.first()[0]))
        above = shared_out(nodes, parents).select(*levels[: depth + 1], F.col("budget").alias("parent_budget"))
    return above.withColumnRenamed("parent_budget", "budget")


def mix(
    docs: DataFrame,
    levels: list[str],
    weights: dict[str, dict[str, float]],
    share: float,
    tokens: str = "size(split(text, ' '))",
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Rows of ``docs`` chosen so that the leaves of the tree get their budgets, and ``epoch``.

    ``levels`` are SQL expressions for a document's place in the tree, ``tokens`` for its cost; the
    total is ``share`` of all tokens. Each epoch has its own seeded order of a leaf's documents; the
    leaf takes epoch after epoch, at most ``epochs``, up to the document that would pass its budget.
    With several epochs a document can be chosen once in each.

    The order is added up in two steps, first over 4096 ranges of the hash, then within the range
    where the budget ends, so a leaf with most of the rows is never sorted as a whole. Texts are
    not moved: each row is compared with the end of its leaf.

    A null level is a branch of its own, named "null". Null and empty texts cost what ``tokens``
    gives, null being nothing. Wholly equal rows are chosen together or not at all. An empty table
    stays empty. A column named ``epoch`` is replaced.
    """
    names = [f"_level{i}" for i in range(len(levels))]
    branches = {name: F.coalesce(F.expr(level).cast("string"), F.lit("null")) for name, level in zip(names, levels, strict=True)}
    keyed = docs.withColumns(branches | {"epoch": F.explode(F.sequence(F.lit(0), F.lit(epochs - 1)))})
    keyed = keyed.withColumn("_order", F.xxhash64(F.lit(seed), "epoch", "doc_id", "text"))
    keyed = keyed.withColumn("_step", F.col("epoch") * STEPS + F.pmod(F.shiftrightunsigned("_order", 32), F.lit(STEPS)))

    cost = F.coalesce(F.expr(tokens).cast("long"), F.lit(0))
    costs = stored(keyed.select(*names, "_step", "_order", cost.alias("cost")), "mixing-costs")
    steps = stored(costs.groupBy(*names, "_step").agg(F.sum("cost").alias("cost")), "mixing-steps")
    leaves = steps.groupBy(*names).agg(F.sum("cost").alias("capacity"))
    total = steps.agg(F.sum("cost")).first()[0] or 0
    by_name = {name: weights[level] for name, level in zip(names, levels, strict=True) if level in weights}
    budgets = leaf_budgets(leaves, names, by_name, share * total / epochs)

    so_far = Window.partitionBy(*names).orderBy("_step")
    last_step = (
        steps.withColumn("spent", F.sum("cost").over(so_far))
        .join(budgets, names)
        .groupBy(*names)
        .agg(
            F.min_by(F.struct("_step", (F.col("budget") - F.col("spent") + F.col("cost")).alias("room")), F.when(F.col("spent") > F.col("budget"), F.col("_step"))).alias("end")
        )
        .select(*names, F.col("end._step").alias("last_step"), F.col("end.room").alias("room"))
    )
    last_step = stored(last_step, "mixing-steps")
    in_step = Window.partitionBy(*names).orderBy("_order")
    last_order = (
        costs.join(last_step, names).filter("_step = last_step")
        .groupBy(*names, "_order", "room").agg(F.sum("cost").alias("cost"))
        .withColumn("spent", F.sum("cost").over(in_step))
        .groupBy(*names).agg(F.max(F.when(F.col("spent") <= F.col("room"), F.col("_order"))).alias("last_order"))
    )
    ends = stored(last_step.join(last_order, names, "left"), "mixing-ends")
    chosen = F.col("last_step").isNull() | (F.col("_step") < F.col("last_step")) | ((F.col("_step") == F.col("last_step")) & (F.col("_order") <= F.col("last_order")))
    return keyed.join(ends, names).filter(chosen).select(*[c for c in docs.columns if c != "epoch"], "epoch")
