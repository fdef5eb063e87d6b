"""Fingerprints of whole texts that differ little when few characters were edited.

Every text walks through the same random choices: at each moment it shows its current character
and, by a coin that depends on the character and the moment, moves on to the next or stays. Walks
that an edit has put out of step soon fall into step again, so texts at a small edit distance show
mostly equal characters at equal moments (Chakraborty, Goldenberg and Koucky, 2016). A fingerprint
keeps what is shown at sampled moments.

To find similar texts, short walks start afresh at anchors throughout the text, so that an edit
disturbs only the walks around it, wherever it is and however many others there are.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareweek.llm.components import components
from fareweek.llm.words import slices
from fareweek.session import stored

#: Sampled moments; each gives one hexadecimal digit.
SAMPLES = 128
#: The coins repeat after so many moments.
PERIOD = 4096
SEED = 20160619
#: Walks that are quicker one by one than together.
FEW = 16
#: One in so many places of a text is an anchor.
ANCHOR_EVERY = 8
#: Moments of a walk from an anchor, which passes about half as many characters.
SHORT_WALK = 32
#: Buckets that each text is put in.
BANDS = 12
#: Characters of the stretches at which two long texts are aligned.
STRETCH = 16
#: Sketches of a bucket that one task compares with each other or with as many others.
BLOCK = 2048
#: Characters of such a block's texts, about.
BLOCK_LENGTH = 1 << 25
#: Rows that the table for finding texts has at most.
SLOTS = 1 << 20


@cache
def waits() -> list[bytes]:
    """For each character class and moment (within the period), moments until the walk moves on."""
    moves = np.random.default_rng(SEED).random((256, PERIOD)) < 0.5
    table = np.zeros((256, PERIOD), np.int64)
    following = np.argmax(moves, axis=1)
    for moment in range(PERIOD - 1, -1, -1):
        following = np.where(moves[:, moment], 0, following + 1)
        table[:, moment] = following + 1
    return [row.tobytes() for row in table.astype(np.uint8)]


@cache
def sampled_moments() -> np.ndarray:
    """For each sample, the moments that it takes as walks get longer.

    The jumps of jump consistent hashing (Lamping and Veach, 2014): a sample's moment is spread
    evenly over a walk of any length, and walks of nearly equal length mostly share it.
    """
    pick = np.random.default_rng(SEED + 1)
    moments = np.zeros((SAMPLES, 120))
    for step in range(1, moments.shape[1]):
        moments[:, step] = np.floor((moments[:, step - 1] + 1) / np.maximum(pick.random(SAMPLES), 1e-9))
    return np.minimum(moments, 2.0**62).astype(np.int64)


@cache
def digits() -> np.ndarray:
    """For each sample and character class, the digit that stands for it."""
    return np.random.default_rng(SEED + 2).integers(0, 16, (SAMPLES, 256))


def character_classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    return ((codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(56)).astype(np.uint8)


def walks(classes: list[np.ndarray], begun: list[np.ndarray]) -> list[np.ndarray]:
    """For each text the moments that its walk spends on each character.

    ``begun`` has those of the texts' first characters, as far as they are known. All texts take
    their next step at once while many are left; the last few, the longest, are walked one by one.
    """
    order = sorted(range(len(classes)), key=lambda i: len(begun[i]) - len(classes[i]))
    left = np.array([len(classes[i]) - len(begun[i]) for i in order])
    ends = np.cumsum(left)
    starts, moment = ends - left, np.array([begun[i].sum(dtype=np.int64) for i in order]) % PERIOD
    shown = np.concatenate([classes[i][len(begun[i]) :] for i in order])
    steps, wait = np.zeros(len(shown), np.uint8), np.frombuffer(b"".join(waits()), np.uint8)
    together = int(left[FEW]) if len(left) > FEW else 0
    walking = np.searchsorted(-left, -np.arange(together))
    places = starts.copy()
    for many in walking.tolist():
        at, now = places[:many], moment[:many]
        look = shown.take(at).astype(np.int64)
        look *= PERIOD
        look += now
        spent = wait.take(look)
        steps[at] = spent
        now += spent
        now %= PERIOD
        at += 1
    for i in range(min(FEW, len(left))):
        now, rest = int(moment[i]), bytearray()
        for character in shown[starts[i] + together : ends[i]].tobytes():
            spent = waits()[character][now % PERIOD]
            now += spent
            rest.append(spent)
        steps[ends[i] - len(rest) : ends[i]] = rest
    found = [np.empty(0, np.uint8)] * len(order)
    for i, start, end in zip(order, starts, ends, strict=True):
        found[i] = np.concatenate([begun[i], steps[start:end]])
    return found


def shown_digits(classes: np.ndarray, steps: np.ndarray) -> str:
    """What a walk shows at the sampled moments, as hexadecimal digits; all 0 for an empty text."""
    if not len(classes):
        return "0" * SAMPLES
    left, moments = np.cumsum(steps, dtype=np.int64), sampled_moments()
    sampled = moments[np.arange(SAMPLES), (moments < left[-1]).sum(axis=1) - 1]
    shown = digits()[np.arange(SAMPLES), classes[np.searchsorted(left, sampled, side="right")]]
    return (shown[::2] << 4 | shown[1::2]).astype(np.uint8).tobytes().hex()


def version_fingerprints(versions: list[list[str | None]]) -> list[list[str]]:
    """Fingerprints of lists of texts: ``SAMPLES`` hexadecimal digits, all 0 for a null or empty text.

    The beginning that a text shares with the one at its place in the list before is walked through
    only once.
    """
    found, before, steps = [], [""] * len(versions[0]), [np.empty(0, np.uint8)] * len(versions[0])
    for version in versions:
        texts = [text or "" for text in version]
        classes = [character_classes(text) for text in texts]
        steps = walks(classes, [x[: common_length(a, 0, b, 0)] for a, b, x in zip(before, texts, steps, strict=True)])
        found.append(list(map(shown_digits, classes, steps)))
        before = texts
    return found


def fingerprint(text: str | None) -> str:
    return version_fingerprints([[text]])[0][0]


def with_fingerprints(docs: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``docs`` with a fingerprint for each text column: ``texts`` maps new columns to them.

    The text columns are dropped. Equal texts have equal fingerprints; null counts as empty. Every
    row is treated alone. An empty table stays empty. A column named like a new one is replaced.
    """

    def of(batches):
        for batch in batches:
            for rows in slices(batch, 2000):
                prints = [pa.array(x, pa.string()) for x in version_fingerprints([rows.column(i).to_pylist() for i in range(len(texts))])]
                yield pa.RecordBatch.from_arrays([rows.column(len(texts)), *prints], ["own", *texts])

    kept = [c for c in docs.columns if c not in texts and c not in texts.values()]
    rows = docs.select(*texts.values(), F.struct(*kept).alias("own"))
    schema = ", ".join([f"own {rows.schema['own'].dataType.simpleString()}", *(f"{name} string" for name in texts)])
    return rows.mapInArrow(of, schema).select("own.*", *texts)


def likeness(a: Column, b: Column) -> Column:
    """The share of equal digits of two fingerprints, from 0 to 1."""
    equal = F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x == y)
    return F.size(F.filter(equal, lambda same: same)) / F.lit(float(SAMPLES))


def common_length(a: str, i: int, b: str, j: int) -> int:
    """How many characters ``a`` from ``i`` on and ``b`` from ``j`` on have in common."""
    most, same, step = min(len(a) - i, len(b) - j), 0, 8
    while same + step <= most and a[i + same : i + same + step] == b[j + same : j + same + step]:
        same += step
        step *= 2
    while step > 1:
        step //= 2
        if same + step <= most and a[i + same : i + same + step] == b[j + same : j + same + step]:
            same += step
    return same


def distance(a: str, b: str) -> int:
    """Characters to insert, remove or replace to turn ``a`` into ``b``, by bit vectors (Myers, 1999)."""
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for i, character in enumerate(a):
        places[character] = places.get(character, 0) | 1 << i
    full, last, edits = (1 << len(a)) - 1, 1 << len(a) >> 1, len(a)
    up, down = full, 0
    for character in b:
        equal = places.get(character, 0)
        across = (((equal & up) + up) ^ up) | equal
        more, less = (down | ~(across | up)) & full, up & across
        edits += bool(more & last) - bool(less & last)
        more, less = (more << 1 | 1) & full, less << 1 & full
        steady = equal | down
        up, down = (less | ~(steady | more)) & full, more & steady
    return edits


def longest_rise(values: np.ndarray) -> list[int]:
    """Indexes of a longest increasing subsequence."""
    lows, ends, before = [], [], []
    for i, value in enumerate(values.tolist()):
        at = bisect_left(lows, value)
        lows[at : at + 1] = [value]
        ends[at : at + 1] = [i]
        before.append(ends[at - 1] if at else -1)
    rise, i = [], ends[-1] if ends else -1
    while i >= 0:
        rise.append(i)
        i = before[i]
    return rise[::-1]


@lru_cache(maxsize=2)
def single_stretches(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Names, ascending, and starts of the stretches of ``STRETCH`` characters that a text holds once.

    The last texts are remembered, as one is often compared with many in turn.
    """
    named, width = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64), 1
    while width < STRETCH:
        named = (named[:-width] * np.uint64(0x9E3779B97F4A7C15)) ^ (named[width:] + (named[width:] >> np.uint64(29)))
        width *= 2
    values, first, count = np.unique(named, return_index=True, return_counts=True)
    return values[count == 1], first[count == 1]


def shared_stretches(a: str, b: str) -> tuple[np.ndarray, np.ndarray]:
    """Where stretches of ``STRETCH`` characters that each text holds once start, in the order of both."""
    (left, left_at), (right, right_at) = single_stretches(a), single_stretches(b)
    _, i, j = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    i, j = left_at[i], right_at[j]
    order = np.argsort(i)
    i, j = i[order], j[order]
    if (np.diff(j) <= 0).any():
        rise = longest_rise(j)
        i, j = i[rise], j[rise]
    return i, j


def within_edits(a: str, b: str, most: int, exact: int = 256, widest: int = 4096) -> bool:
    """Whether at most ``most`` inserted, removed or replaced characters turn ``a`` into ``b``.

    Texts of more than ``exact`` characters are cut where both hold the same stretch, and the edits
    of the parts are added up. Parts of more than ``widest`` characters that share no stretch count
    as rewritten. So the edits are never underrated, and time grows with the length alone.
    """
    if abs(len(a) - len(b)) > most:
        return False
    if min(len(a), len(b)) <= exact:
        return distance(a, b) <= most
    i, j = shared_stretches(a, b)
    i, j = np.concatenate([[0], i, [len(a)]]), np.concatenate([[0], j, [len(b)]])
    edits = 0
    for k in np.flatnonzero((np.diff(i) != 1) | (np.diff(j) != 1)).tolist():
        one, other = a[i[k] : i[k + 1]], b[j[k] : j[k + 1]]
        same = common_length(one, 0, other, 0)
        one, other = one[same:], other[same:]
        edits += distance(one, other) if min(len(one), len(other)) <= widest else max(len(one), len(other))
        if edits > most:
            return False
    return True


@cache
def short_walks() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What all short walks share: coins, moments that count, and numbers that choose walks."""
    pick = np.random.default_rng(SEED + 3)
    coins = pick.random((SHORT_WALK, 256)) < 0.5
    coins[:, 0] = False  # the class after a text's end
    counts = np.sort(pick.permutation(SHORT_WALK)[: SHORT_WALK // 2])
    salts, factors = pick.integers(0, 1 << 63, (2, SAMPLES), np.uint64)
    return coins, counts, salts, factors * np.uint64(2) + np.uint64(1)


def sketches(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each text ``SAMPLES`` digits, two to a byte, and ``BANDS`` buckets.

    A short walk starts at the text's first character and at each anchor, a place whose next four
    characters have a certain hash. Half of the moments of a walk give its name. Each digit stands
    for the walk whose name comes first in an order of its own, so the share of equal digits follows
    the share of equal walks. Two digits' walks, in full, make a bucket.
    """
    coins, counts, salts, factors = short_walks()
    mix = np.uint64(0x9E3779B97F4A7C15)
    ends = np.cumsum([len(text) + 1 for text in texts]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    classes = np.maximum(character_classes("".join(text + " " for text in texts)), 1)
    classes[ends] = 0
    context = np.concatenate([classes, np.zeros(3, np.uint8)]).astype(np.uint32)
    context = context[:-3] | context[1:-2] << 8 | context[2:-1] << 16 | context[3:] << 24
    anchor = (context * np.uint32(0x9E3779B1)) >> np.uint32(16) < (1 << 16) // ANCHOR_EVERY
    anchor[ends] = False
    anchor[starts] = True
    place = np.flatnonzero(anchor)
    firsts = np.searchsorted(place, starts)
    names = np.zeros(len(place), np.uint64)
    for moment in range(SHORT_WALK):
        shown = classes[place]
        if moment in counts:
            names = (names ^ shown) * mix
            names ^= names >> np.uint64(32)
        place += coins[moment][shown]
    lowest, keys = np.empty((SAMPLES, len(texts)), np.uint64), np.empty_like(names)
    for k in range(SAMPLES):
        np.multiply(np.bitwise_xor(names, salts[k], out=keys), factors[k], out=keys)
        np.minimum.reduceat(keys, firsts, out=lowest[k])
    lowest = lowest.T * mix
    nibbles = (lowest >> np.uint64(60)).astype(np.uint8)
    pairs = lowest[:, : 2 * BANDS].reshape(-1, BANDS, 2)
    buckets = (pairs[:, :, 0] ^ (pairs[:, :, 1] >> np.uint64(7))) * mix + np.arange(BANDS, dtype=np.uint64)
    return nibbles[:, ::2] << 4 | nibbles[:, 1::2], buckets.view(np.int64)


def text_sketches(docs: DataFrame) -> DataFrame:
    """``id`` (the ``xxhash64``), ``length``, ``digits`` and ``buckets`` of each different text; null counts as empty."""

    def of(batches):
        for batch in batches:
            for rows in slices(batch, 100):
                texts = rows.column(1).to_pylist()
                digits, buckets = sketches(texts)
                listed = pa.ListArray.from_arrays(np.arange(0, buckets.size + 1, BANDS, dtype=np.int32), pa.array(buckets.ravel()))
                columns = [rows.column(0), pa.array(map(len, texts), pa.int64()), pa.array([x.tobytes() for x in digits], pa.binary()), listed]
                yield pa.RecordBatch.from_arrays(columns, ["id", "length", "digits", "buckets"])

    text = F.coalesce("text", F.lit(""))
    found = docs.select(F.xxhash64(text).alias("id"), text.alias("text")).mapInArrow(of, "id long, length long, digits binary, buckets array<long>")
    return found.dropDuplicates(["id"])


def alike(digits: pa.Array, min_likeness: float) -> Iterator[tuple[int, np.ndarray]]:
    """Which sketches are alike, as a square table of which a few rows come at a time, after the first one's number."""
    words = np.frombuffer(b"".join(digits.to_pylist()), "<u8").reshape(len(digits), -1)
    ones, allowed = np.uint64(0x1111111111111111), int(SAMPLES * (1 - min_likeness) + 1e-9)
    for start in range(0, len(words), 64):
        differ = words[start : start + 64, None] ^ words[None]
        differ |= differ >> np.uint64(1)
        differ |= differ >> np.uint64(2)
        yield start, np.bitwise_count(differ & ones).sum(axis=2, dtype=np.int64) <= allowed


def first_partners(ids: np.ndarray, digits: pa.Array, min_likeness: float) -> tuple[np.ndarray, np.ndarray]:
    """The texts that have alike ones among the others, and for each the smallest of these."""
    order = np.argsort(ids)
    ids, found = ids[order], []
    for start, near in alike(digits.take(pa.array(order)), min_likeness):
        rows = np.arange(len(near))
        near[rows, start + rows] = False
        named = np.flatnonzero(near.any(axis=1))
        found.append((ids[start + named], ids[near[named].argmax(axis=1)]))
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def open_pairs(members: pa.StructArray, bucket: int, min_likeness: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of a bucket's alike members that are not linked yet.

    A pair that shares several buckets is only found in the first. Of members from two blocks, only
    pairs from different blocks are found.
    """
    components, blocks = members.field("component").to_numpy(), members.field("block").to_numpy()
    buckets = members.field("buckets").flatten().to_numpy().reshape(len(members), BANDS)
    for start, near in alike(members.field("digits"), min_likeness):
        near &= components[start : start + 64, None] != components
        if blocks.min() < blocks.max():
            near &= blocks[start : start + 64, None] != blocks
        left, right = np.nonzero(near)
        left += start
        left, right = left[left < right], right[left < right]
        first = (buckets[left] == buckets[right]).argmax(axis=1)
        here = buckets[left, first] == bucket
        yield left[here], right[here]


def bucket_members(known: DataFrame) -> DataFrame:
    """``id`` and ``bucket`` of texts that share a bucket with others.

    A bucket of more than ``BLOCK`` members or ``BLOCK_LENGTH`` characters is dealt into ``blocks``;
    ``block`` is the member's own.
    """
    members = known.select("id", "length", F.explode("buckets").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("count"), F.sum("length").alias("sum")).filter("count > 1")
    blocks = F.greatest(F.ceil(F.col("count") / BLOCK), F.ceil(F.col("sum") / BLOCK_LENGTH)).cast("long")
    members = members.join(sizes, "bucket").select("id", "bucket", blocks.alias("blocks"))
    return members.withColumn("block", F.pmod(F.xxhash64("id", "bucket"), "blocks"))


def texts_of(wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """``id`` and ``text`` for each ``id`` of ``wanted``, from the texts of ``docs``.

    A broadcast table of fixed size first sorts out most other texts, so that they are not moved.
    """
    slot = F.pmod("id", F.lit(SLOTS)).alias("slot")
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text")).withColumn("id", F.xxhash64("text"))
    texts = texts.withColumn("slot", slot).join(F.broadcast(wanted.select(slot).distinct()), "slot", "left_semi")
    return texts.join(wanted, "id", "left_semi").groupBy("id").agg(F.first("text").alias("text"))


def named_partners(members: DataFrame, known: DataFrame, min_likeness: float) -> DataFrame:
    """``a`` and ``b``: each text that has alike ones in its blocks, paired with the smallest of these."""

    def of(batches):
        for batch in batches:
            for rows in slices(batch):
                found = [first_partners(x.values.field("id").to_numpy(), x.values.field("digits"), min_likeness) for x in rows.column(0)]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["a", "b"])

    blocks = members.join(known.select("id", "digits"), "id").groupBy("bucket", "block").agg(F.collect_list(F.struct("id", "digits")).alias("members"))
    named = blocks.select("members").mapInArrow(of, "a long, b long").groupBy("a").agg(F.min("b").alias("b"))
    return named.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_pairs(pairs: DataFrame, texts: DataFrame, max_edits: float) -> DataFrame:
    """Those of the ``pairs`` whose texts differ by few edits."""

    def of(batches):
        for batch in batches:
            for rows in slices(batch):
                texts = zip(rows.column(2).to_pylist(), rows.column(3).to_pylist(), strict=True)
                near = [within_edits(a, b, int(max_edits * max(len(a), len(b)) + 1e-9)) for a, b in texts]
                yield rows.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    whole = pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
    return whole.select("a", "b", "text_a", "text_b").mapInArrow(of, "a long, b long")


def open_members(members: DataFrame, known: DataFrame, linked: DataFrame, min_likeness: float) -> DataFrame:
    """Members of each bucket that are alike without being linked, with all that comparing them takes.

    Each two blocks of a bucket meet, and each block meets itself: ``low`` and ``high`` name the two.
    """

    def of(batches):
        for batch in batches:
            for rows in slices(batch):
                kept, at = [], []
                for i, (bucket, group) in enumerate(zip(rows.column(0).to_pylist(), rows.column(3), strict=True)):
                    found = [x for pair in open_pairs(group.values, bucket, min_likeness) for x in pair]
                    found = np.unique(np.concatenate(found))
                    kept.append(group.values.take(pa.array(found)))
                    at.append(np.full(len(found), i))
                met = rows.select(["bucket", "low", "high"]).take(pa.array(np.concatenate(at)))
                yield pa.RecordBatch.from_arrays([*met.columns, pa.concat_arrays(kept)], [*met.schema.names, "member"])

    component = F.coalesce("component", "id").alias("component")
    spans = members.join(linked, "id", "left").select("bucket", component).groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    left = members.join(spans.filter("low < high"), "bucket", "left_semi")
    left = left.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    named = known.join(linked, "id", "left").select("id", component, "digits", "buckets")
    member = F.struct("id", "component", "block", "digits", "buckets")
    left = left.join(named, "id").select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), member.alias("member"))
    met = left.groupBy("bucket", "low", "high").agg(F.collect_list("member").alias("members")).filter("size(members) > 1")
    schema = f"bucket long, low long, high long, member {left.schema['member'].dataType.simpleString()}"
    return met.mapInArrow(of, schema)


def remaining_links(members: DataFrame, texts: DataFrame, max_edits: float, min_likeness: float) -> DataFrame:
    """Links ``a, b`` between ``open_members`` whose texts differ by few edits.

    All pairs are compared, but for those that other links of the same block have joined meanwhile.
    """

    def of(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        rows, texts = group["member"].chunk(0), group["text"].to_pylist()
        ids, joined, links = rows.field("id").to_numpy(), rows.field("component").to_numpy().copy(), []
        for left, right in open_pairs(rows, group["bucket"][0].as_py(), min_likeness):
            for i, j in zip(left.tolist(), right.tolist(), strict=True):
                if joined[i] != joined[j] and within_edits(texts[i], texts[j], int(max_edits * max(len(texts[i]), len(texts[j])) + 1e-9)):
                    joined[joined == joined[j]] = joined[i]
                    links.append((i, j))
        ends = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": ids[ends[:, 0]], "b": ids[ends[:, 1]]})

    whole = members.withColumn("id", F.col("member.id")).join(texts, "id").select("bucket", "low", "high", "member", "text")
    return whole.groupBy("bucket", "low", "high").applyInArrow(of, "a long, b long")


def similar_groups(docs: DataFrame, max_edits: float = 0.2, min_likeness: float = 0.5) -> DataFrame:
    """``text_hash`` and ``group`` of every different text of ``docs``.

    ``text_hash`` is the ``xxhash64`` of the text, where null counts as empty; ``group`` is the
    smallest of the texts linked with it. Two texts are linked when the edits between them are at
    most ``max_edits`` of the longer one's characters. Repeated texts count as one. An empty table
    gives no rows. Columns other than ``text`` are ignored.

    Texts are compared when they share a bucket and ``min_likeness`` of their sketches' digits. That
    finds nearly all copies whose edits lie together, and those with edits all over the text up to
    about 2 in 100 characters; beyond that, more and more are missed. First each text is compared
    with one partner, which joins most of a large group by as many links as it has texts. Then all
    pairs that are alike but not joined are compared where their bucket's texts lie together.
    """
    known = stored(text_sketches(docs), "text-sketches")
    members = stored(bucket_members(known), "text-buckets")
    pairs = stored(named_partners(members, known, min_likeness), "text-pairs")
    texts = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), docs)
    links = stored(near_pairs(pairs, texts, max_edits), "text-links")
    linked = components(links).withColumnRenamed("node", "id")
    left = stored(open_members(members, known, linked, min_likeness), "open-texts")
    if not left.isEmpty():
        texts = texts_of(left.select("member.id").distinct(), docs)
        links = links.union(stored(remaining_links(left, texts, max_edits, min_likeness), "text-links"))
        linked = components(links).withColumnRenamed("node", "id")
    groups = known.select("id").join(linked, "id", "left")
    return groups.select(F.col("id").alias("text_hash"), F.coalesce("component", "id").alias("group"))
