"""Near-duplicate documents by SimHash fingerprints within a few bits of each other."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fareweek.llm.components import components
from fareweek.llm.words import slices
from fareweek.session import stored

BITS = 64
FULL = (1 << BITS) - 1
#: Children of a node of the index that is searched within a task.
FAN_OUT = 16


def simhash(text: bytes | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of a UTF-8 text's word shingles; 0 for a text without words.

    A bit is set when it is set in over half of the shingles' hashes.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), np.dtype("<u8"), len(words) - width + 1)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        part = hashes[start : start + (1 << 14)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed long) of every document's whole text."""

    def of(batches):
        for batch in batches:
            for rows in slices(batch):
                prints = np.array([simhash(text, shingle_words) for text in rows.column(1).to_pylist()], np.uint64)
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(of, "doc_id long, fingerprint long")


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Each value's position in the Gray code, where neighbours differ in one bit."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of ``prints``, sorted by Gray rank, that differ in at most ``max_bits`` bits.

    A node of the index stands for 16 nodes below it and holds the bits on which they all agree.
    Two nodes whose common bits differ too often are dropped with everything below them.
    """
    levels = [(np.full(len(prints), FULL, np.uint64), prints)]
    while len(levels[-1][0]) > FAN_OUT:
        known, pattern = levels[-1]
        starts = np.arange(0, len(known), FAN_OUT)
        ones, some = np.bitwise_and.reduceat(pattern, starts), np.bitwise_or.reduceat(pattern, starts)
        agreed = np.bitwise_and.reduceat(known, starts) & ~(ones ^ some)
        levels.append((agreed, ones & agreed))
    left, right = np.triu_indices(len(levels[-1][0]))
    for depth in range(len(levels) - 1, -1, -1):
        known, pattern = levels[depth]
        differences = np.bitwise_count((pattern[left] ^ pattern[right]) & known[left] & known[right])
        near = differences <= max_bits
        left, right = left[near], right[near]
        if depth:
            below = np.arange(FAN_OUT)
            left = np.repeat(left[:, None] * FAN_OUT + below, FAN_OUT, axis=1).ravel()
            right = np.tile(right[:, None] * FAN_OUT + below, (1, FAN_OUT)).ravel()
            inside = (left <= right) & (right < len(levels[depth - 1][0]))
            left, right = left[inside], right[inside]
    apart = left < right
    return left[apart], right[apart]


def lowest_reachable(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` items the smallest index that the pairs connect it with."""
    labels = np.arange(size)
    while True:
        low = np.minimum(labels[left], labels[right])
        after = labels.copy()
        np.minimum.at(after, left, low)
        np.minimum.at(after, right, low)
        after = after[after]
        if np.array_equal(after, labels):
            return labels
        labels = after


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def refined(mask: int, parts: int) -> list[int]:
    """``mask`` with one of ``parts`` equal shares of its missing bits added, for each share."""
    free = [bit for bit in range(BITS) if not mask >> bit & 1]
    shares = [free[len(free) * i // parts : len(free) * (i + 1) // parts] for i in range(parts)]
    return [mask | sum(1 << bit for bit in share) for share in shares]


def pattern_groups(prints: DataFrame, max_bits: int, limit: int) -> DataFrame:
    """Upper nodes of the index: ``mask``, ``pattern`` and the ``members`` that share the pattern.

    Of ``max_bits + 1`` shares of the bits, two values within ``max_bits`` agree on at least one
    whole share, so they meet in a group. Groups over ``limit`` members are divided again by shares
    of their remaining bits, which keeps that promise, until every group fits: a group with few
    free bits cannot be large. No member is dropped.
    """
    masks, found = refined(0, max_bits + 1), None
    rows = prints.select("fingerprint", F.explode(F.array(*[F.lit(signed(m)) for m in masks])).alias("mask"))
    while True:
        rows = rows.withColumn("pattern", F.col("fingerprint").bitwiseAND(F.col("mask")))
        sizes = stored(rows.groupBy("mask", "pattern").count().filter("count > 1"), "simhash-groups")
        fitting = (
            rows.join(sizes.filter(F.col("count") <= limit), ["mask", "pattern"], "left_semi")
            .groupBy("mask", "pattern")
            .agg(F.collect_list("fingerprint").alias("members"))
        )
        found = fitting if found is None else found.union(fitting)
        large = sizes.filter(F.col("count") > limit)
        if large.isEmpty():
            return found
        finer = {mask: refined(mask, max_bits + 1) for mask in masks}
        pairs = [(signed(mask), signed(fine)) for mask, fines in finer.items() for fine in fines]
        steps = prints.sparkSession.createDataFrame(pairs, "mask long, fine long")
        rows = stored(
            rows.join(large, ["mask", "pattern"], "left_semi")
            .join(F.broadcast(steps), "mask")
            .select("fingerprint", F.col("fine").alias("mask")),
            "simhash-large-groups",
        )
        masks = [fine for fines in finer.values() for fine in fines]


def links(prints: DataFrame, max_bits: int = 2, limit: int = 4096) -> DataFrame:
    """Links ``(a, b)`` that connect exactly the fingerprints within ``max_bits`` bits, directly or in steps.

    Within a group of the index every member is linked to the first that it reaches, so a group
    never gives more links than members.
    """

    def search(batches):
        for batch in batches:
            near, first = [], []
            for members in batch.column(0):
                values = members.values.to_numpy(zero_copy_only=False).view(np.uint64)
                values = values[np.argsort(gray_rank(values))]
                left, right = close_pairs(values, max_bits)
                if len(left):
                    low = lowest_reachable(len(values), left, right)
                    moved = low < np.arange(len(values))
                    near.append(values[moved])
                    first.append(values[low[moved]])
            if near:
                a, b = (pa.array(np.concatenate(x).view(np.int64)) for x in (near, first))
                yield pa.RecordBatch.from_arrays([a, b], ["a", "b"])

    return pattern_groups(prints, max_bits, limit).select("members").mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest ``doc_id`` that links reach, the document's own included.

    Null and empty texts have the fingerprint 0 and are linked like any other. Rows without a
    ``doc_id`` take part and are never a component's name unless it has no other. Repeated rows are
    returned as often as they occur. An empty table gives no rows. Other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle_words), "simhash")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    labels = components(links(distinct.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(labels, "fingerprint", "left").withColumn("root", F.coalesce("component", "fingerprint"))
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    by_print = rooted.select("fingerprint", "root").join(names, "root").drop("root")
    return prints.join(by_print, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` less near-duplicates: of each component the document with the smallest ``doc_id`` stays.

    Rows that share a ``doc_id`` count as one document, of which one row stays. Rows without one
    all stay, as nothing names them.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    firsts = groups.filter("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(firsts, "doc_id").select(*docs.columns).dropDuplicates(["doc_id"])
    return kept.union(docs.filter("doc_id is null"))
