import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from fareweek.llm.components import components
from fareweek.llm.simhash import close_pairs, gray_rank, links, near_duplicates, pattern_groups, signed, simhash
from tests.llm.texts import DOCS, odd_documents


def plain_simhash(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, max_bits):
    label = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= max_bits and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def clustered(seed, size):
    """Random values, chains of values one or two bits apart, and many that share most bits."""
    pick = random.Random(seed)
    values = {pick.getrandbits(64) for _ in range(size // 3)} | {0, (1 << 64) - 1}
    value = pick.getrandbits(64)
    while len(values) < size:
        value = value ^ (1 << pick.randrange(64)) ^ (1 << pick.randrange(12))
        values.add(value if pick.random() < 0.7 else value & ~0xFFF | pick.getrandbits(12))
    return sorted(values)


def test_fingerprint_of_whole_texts():
    for text in (None, "", " \n", "One", "two words", "A b C d\x0be f " * 50, "x y z", "\x1cÉa b\x1c"):
        assert simhash(text and text.encode()) == plain_simhash(text)


@pytest.mark.parametrize("size", [3, 60, 700])
def test_index_finds_exactly_the_close_pairs(size):
    values = np.array(clustered(size, size), np.uint64)
    values = values[np.argsort(gray_rank(values))]
    left, right = close_pairs(values, 2)
    close = np.bitwise_count(values[:, None] ^ values[None, :]) <= 2
    assert set(zip(left.tolist(), right.tolist(), strict=True)) == set(zip(*map(np.ndarray.tolist, np.nonzero(np.triu(close, 1))), strict=True))


@pytest.mark.parametrize("limit", [4096, 8])
def test_groups_of_any_limit_keep_all_links(spark, limit):
    values = clustered(5, 250)
    prints = spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")
    found = {r.node: r.component for r in components(links(prints, 2, limit)).collect()}
    want = plain_components(values, 2)
    roots = {}
    for v in values:
        roots.setdefault(want[v], set()).add(found.get(signed(v), signed(v)))
    assert all(len(r) == 1 for r in roots.values())
    assert len({next(iter(r)) for r in roots.values()}) == len(roots)
    assert all(len(g.members) <= limit for g in pattern_groups(prints, 2, limit).collect())


def test_near_duplicates_of_odd_documents(spark):
    docs = odd_documents(spark)
    rows = docs.collect()
    prints = {plain_simhash(d.text) for d in rows}
    label = plain_components(sorted(prints), 2)
    names = {}
    for d in rows:
        if d.doc_id is not None:
            root = label[plain_simhash(d.text)]
            names[root] = min(names.get(root, d.doc_id), d.doc_id)
    want = sorted((str(d.doc_id), f"{plain_simhash(d.text):016x}", names.get(label[plain_simhash(d.text)])) for d in rows)
    got = sorted((str(d.doc_id), d.fingerprint, d.component_id) for d in near_duplicates(docs).collect())
    assert [x[:2] for x in got] == [x[:2] for x in want]
    assert got == want


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
