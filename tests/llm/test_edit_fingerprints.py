import random

from pyspark.sql import functions as F

from fareweek.llm import edit_fingerprints
from fareweek.llm.edit_fingerprints import (
    SAMPLES,
    bucket_members,
    distance,
    fingerprint,
    likeness,
    named_partners,
    open_members,
    similar_groups,
    text_sketches,
    version_fingerprints,
    with_fingerprints,
    within_edits,
)
from tests.llm.texts import DOCS, odd_documents, prose


def same(a, b):
    return sum(x == y for x, y in zip(fingerprint(a), fingerprint(b), strict=True)) / SAMPLES


def edited(text, share, pick):
    """``text`` with that share of its characters removed, replaced or followed by another."""
    characters = list(text)
    for at in pick.sample(range(len(text)), round(share * len(text))):
        characters[at] = pick.choice(["", "x", characters[at] + "y"])
    return "".join(characters)


def groups_of(spark, texts):
    """The group of each text."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = docs.withColumn("text_hash", F.xxhash64("text")).join(similar_groups(docs), "text_hash")
    return [r.group for r in found.orderBy("doc_id").collect()]


def test_few_edits_change_few_digits():
    pick = random.Random(3)
    for size in (80, 500, 3000):
        text = prose(size, size)
        changed = list(text)
        for _ in range(4):
            at = pick.randrange(len(changed))
            changed[at : at + 1] = pick.choice(["", "x", changed[at] + "y"])
        assert same(text, "".join(changed)) > 0.75
        assert same(text, prose(size + 1, size)) < 0.4
        assert same(text, text) == 1


def test_versions_have_the_fingerprints_that_they_have_alone():
    texts = [None, "", "z", *(prose(i, 3 * i + 1) for i in range(60)), prose(3, 2000)]
    versions = [texts, [(x or "")[: len(x or "") // 2] + " end" for x in texts], texts[::-1], [None] * len(texts)]
    assert version_fingerprints(versions) == [[fingerprint(x) for x in version] for version in versions]


def test_groups_hold_edited_copies(spark):
    """Copies with edits all over them, with a new ending or a part taken out; and texts repeated."""
    pick = random.Random(11)
    texts = [prose(i, 300) for i in range(60)]
    scattered = [edited(text, share, pick) for share in (0.005, 0.01, 0.02) for text in texts]
    together = [text[:-12] + "other ending" for text in texts] + [text[:400] + text[600:] for text in texts]
    group = groups_of(spark, texts + scattered + together + [texts[0]] * 5)
    assert len(set(group[:60])) == 60
    linked = [group[60 + i] == group[i % 60] for i in range(300)]
    assert all(sum(linked[i : i + 60]) >= 0.9 * 60 for i in range(0, 300, 60))
    assert set(group[360:]) == {group[0]}


def test_only_texts_with_few_edits_are_linked(spark):
    """The second text has 3 of 10 characters replaced, the third 1 of 10."""
    text = prose(1, 400)
    cut, short = len(text) * 7 // 10, len(text) * 9 // 10
    group = groups_of(spark, [text, text[:cut] + prose(2, 400)[: len(text) - cut], text[:short] + prose(3, 400)[: len(text) - short]])
    assert group[0] == group[2] != group[1]


def test_long_texts_are_compared_in_parts():
    pick = random.Random(4)
    for share in (0.001, 0.01, 0.05):
        a = prose(pick.random(), 400)
        b = edited(a[:900] + a[1000:], share, pick)
        edits = distance(a, b)
        assert not within_edits(a, b, edits - 1) and within_edits(a, b, edits + edits // 10 + 2)
    million = "".join(pick.choices("abcdefgh ", k=1_000_000))
    assert within_edits(million, edited(million, 0.01, pick), 20_000)
    assert not within_edits(million, million[::-1], 200_000)


def test_bounded_edit_distance():
    def plain_distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            before, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                before, row[j] = row[j], min(before + (x != y), row[j] + 1, row[j - 1] + 1)
        return row[-1]

    pick = random.Random(7)
    for _ in range(400):
        a, b = ("".join(pick.choice("abé") for _ in range(pick.randint(0, 40))) for _ in range(2))
        b = pick.choice([b, a[: len(a) // 2] + b[:3] + a[len(a) // 2 + 2 :]])
        edits = plain_distance(a, b)
        assert distance(a, b) == edits and within_edits(a, b, edits) and (edits == 0 or not within_edits(a, b, edits - 1))


def test_variants_of_a_template_meet_in_a_large_bucket(spark, monkeypatch):
    """Variants replace a part of one template, so pairs differ in up to a third of their characters."""
    monkeypatch.setattr(edit_fingerprints, "BLOCK", 25)
    pick, template, texts = random.Random(5), prose(0, 150), []
    for i in range(70):
        size = len(template) * pick.choice([5, 12, 16]) // 100
        at = pick.randrange(len(template) - size)
        texts.append(template[:at] + prose(i + 1, 80)[:size] + template[at + size :])
    group = groups_of(spark, texts)
    alike = [(i, j) for i in range(70) for j in range(i) if distance(texts[i], texts[j]) <= 0.2 * max(len(texts[i]), len(texts[j]))]
    assert len(alike) > 300 and all(group[i] == group[j] for i, j in alike)


def test_odd_rows(spark):
    docs = odd_documents(spark).withColumnRenamed("before", "fingerprint")
    got = with_fingerprints(docs, {"fingerprint": "text"})
    assert got.columns == ["doc_id", "lang", "source", "fingerprint"]
    prints = {r.doc_id: r.fingerprint for r in got.collect()}
    assert prints[0] == prints[1] == "0" * SAMPLES != prints[3]
    assert prints[8] == prints[9]
    alike = got.select(likeness(F.col("fingerprint"), F.col("fingerprint")).alias("x")).distinct().collect()
    assert [r.x for r in alike] == [1.0]
    none = with_fingerprints(spark.createDataFrame([], DOCS), {"print": "text"})
    assert none.count() == 0 and similar_groups(spark.createDataFrame([], DOCS)).count() == 0
    texts = {r.text or "" for r in docs.collect()}
    assert similar_groups(docs).select("text_hash").distinct().count() == similar_groups(docs).count() == len(texts)


def test_a_large_group_gives_few_pairs(spark):
    """Each text is paired at most once, however many buckets and texts like it there are."""
    pick, text = random.Random(8), prose(2, 200)
    texts = [edited(text, 0.005, pick) for _ in range(150)]
    known = text_sketches(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).cache()
    members = bucket_members(known).cache()
    assert members.count() > 5 * 150
    pairs = named_partners(members, known, 0.5)
    assert 100 < pairs.count() < 150
    linked = known.select("id", F.lit(0).cast("long").alias("component"))
    assert open_members(members, known, linked, 0.5).isEmpty()
