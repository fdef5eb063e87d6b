"""Phrases whose words occur together far more often than apart.

Counting every phrase of up to five words would move several rows for each word of a corpus. A phrase
is common only if its parts are, so lengths are counted in turn: words, then pairs of common words, then
longer phrases whose pairs are all common. Common parts are remembered in a table of bits whose size
is fixed; parts that share a bit by chance cost time but change no count.

Each task indexes its words in shards. A shard's index is a Burrows-Wheeler transform over word
numbers. All phrases of one length are intervals of its sorted suffixes, and one step back through the
transform extends every interval to the left at once. So each phrase of ``n + 1`` words is found as a
left extension of its last ``n`` words; it is also a right extension of its first ``n``.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fareweek.llm.words import slices
from fareweek.session import stored

#: Words of a shard; a shard ends with the document that reaches it.
SHARD_WORDS = 1_000_000
#: The table of common parts has 2 ** TABLE_BITS bits (16 MB).
TABLE_BITS = 27
#: A language for texts that name none.
UNKNOWN = "und"

# Bytes that end a piece become line feeds, tabs become spaces, and ASCII letters lower case.
BYTES = bytes(10 if b in b".,;:!?\n\v\f\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))


def numbered(texts: list[bytes | None], numbers: dict[bytes, int]) -> np.ndarray:
    """The numbers of all words of ``texts``; 0 before, between and after pieces."""
    marked = b"\n".join([b"", *(x or b"" for x in texts), b""]).translate(BYTES).replace(b"\n", b" \n ")
    found = np.fromiter(map(numbers.__getitem__, marked.split(b" ")), np.int32)
    return found[found >= 0]


class Numbers(dict):
    """Numbers words from 1 on as they come; an empty word is -1, the end of a piece 0."""

    def __init__(self):
        super().__init__({b"": -1, b"\n": 0})
        self.following = count(1)

    def __missing__(self, word: bytes) -> int:
        self[word] = number = next(self.following)
        return number


def bits(size: int, words: np.ndarray, others: np.ndarray | None = None) -> np.ndarray:
    """The bit, of ``2 ** size``, of each word or each pair of words, given by their 64-bit hashes."""
    mixed = words * np.uint64(0x9E3779B97F4A7C15)
    if others is not None:
        mixed = (mixed ^ (mixed >> np.uint64(29)) ^ others) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed >> np.uint64(64 - size)


def hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def is_set(table: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def phrases(text: np.ndarray, lengths: range, joined: np.ndarray | None = None):
    """For each of ``lengths``, one place of every phrase in ``text`` and how often it occurs.

    ``text`` has word numbers, and 0 at both ends and wherever no phrase goes on. Words at places where
    ``joined`` is false are not joined to the word before.
    """
    suffixes = np.arange(len(text))
    for _ in range(lengths[-1]):  # sorted by one more word each time
        suffixes = suffixes - 1
        suffixes = suffixes[np.argsort(text[suffixes], kind="stable")] % len(text)
    first = text[suffixes]
    back = np.argsort(text[suffixes - 1], kind="stable")  # from a suffix to the one that starts a word later
    going = True if joined is None else joined[suffixes][back]
    interval = np.where(first > 0, first, -1)
    for length in range(1, lengths[-1] + 1):
        if length > 1:
            later = interval[back]
            starts = np.r_[True, (first[1:] != first[:-1]) | (later[1:] != later[:-1])]
            interval = np.where((first > 0) & (later >= 0) & going, np.cumsum(starts), -1)
        if length in lengths:
            starts = np.flatnonzero(np.r_[True, interval[1:] != interval[:-1]])
            counts = np.diff(np.r_[starts, len(interval)])
            live = interval[starts] >= 0
            yield length, suffixes[starts[live]], counts[live]


def phrase_counts(docs: DataFrame, lengths: range, shard_words: int, common: np.ndarray | None = None) -> DataFrame:
    """``lang``, ``phrase`` and ``f``, how often each phrase of ``lengths`` words occurs in ``docs``.

    With ``common``, phrases that have a part outside it may be left out: words for phrases of two
    words, pairs of words for longer ones.
    """

    def shard(texts: dict[str, list[np.ndarray]], numbers: Numbers):
        words = list(numbers)[1:]
        known = pa.array(words, pa.binary())
        if common is not None:
            hashed, table_bits = hashes(words), len(common).bit_length() + 2
        for lang, parts in texts.items():
            text, joined = np.concatenate(parts), None
            if common is not None and lengths[0] == 2:
                text = np.where(is_set(common, bits(table_bits, hashed))[text], text, 0)
            elif common is not None:
                joined = is_set(common, bits(table_bits, hashed[np.roll(text, 1)], hashed[text]))
                alone = ~(joined | np.roll(joined, -1))
                text = np.where(alone, 0, text)
            kept = (text > 0) | (np.roll(text, 1) > 0)  # one 0 after another says nothing new
            kept[0] = True
            text, joined = text[kept], None if joined is None else joined[kept]
            for length, places, counts in phrases(text, lengths, joined):
                for start in range(0, len(places), 100_000):
                    at = places[start : start + 100_000]
                    columns = [known.take(pa.array(text[at + i])) for i in range(length)]
                    phrase = pc.binary_join_element_wise(*columns, b" ") if length > 1 else columns[0]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(at), pa.string()), phrase.cast(pa.string()), pa.array(counts[start : start + 100_000])], ["lang", "phrase", "f"]
                    )

    def of(batches):
        texts, numbers, size = {}, Numbers(), 0
        for batch in batches:
            for rows in slices(batch):
                by_lang = {}
                for lang, text in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist(), strict=True):
                    by_lang.setdefault(lang, []).append(text)
                for lang, own in by_lang.items():
                    texts.setdefault(lang, []).append(numbered(own, numbers))
                    size += len(texts[lang][-1])
                if size >= shard_words:
                    yield from shard(texts, numbers)
                    texts, numbers, size = {}, Numbers(), 0
        yield from shard(texts, numbers)

    rows = docs.select(F.coalesce("lang", F.lit(UNKNOWN)), F.col("text").cast("binary"))
    found = rows.mapInArrow(of, "lang string, phrase string, f long")
    return found.groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def bit_table(counts: DataFrame, size: int) -> np.ndarray:
    """A table of ``2 ** size`` bits, in bytes, with those of all phrases (of one or two words) set."""

    def of(batches):
        for batch in batches:
            words = [x.encode().split(b" ") for x in batch.column(0).to_pylist()]
            parts = [hashes(list(x)) for x in zip(*words, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(bits(size, *parts).astype(np.int64))], ["bit"])

    found = counts.select("phrase").mapInArrow(of, "bit long")
    packed = found.groupBy(F.shiftright("bit", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits"))
    rows = packed.toArrow()  # at most 2 ** size / 64 rows
    table = np.zeros((1 << size) // 64, "<i8")
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return table.view(np.uint8)


def part(phrase: str, first: Column | int, length: Column) -> Column:
    """``length`` words of a phrase from word number ``first`` (from 1) on."""
    return F.array_join(F.slice(F.split(phrase, " "), first, length), " ")


def collocations(
    docs: DataFrame, min_count: int = 100, longest: int = 5, most: int = 2000, shard_words: int = SHARD_WORDS, table_bits: int = TABLE_BITS
) -> DataFrame:
    """The best phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Words are what stands between spaces and tabs; phrases do not go beyond ``.,;:!?`` or the end of a
    line, and ASCII letters are lowered. A phrase of two to ``longest`` words that occurs ``a >=
    min_count`` times scores ``floor(1000 * a * n / (l * r))``: ``n`` is the number of words of its
    language, ``l`` and ``r`` are the counts of its two parts when it is cut where the score is lowest
    (ties: the first such cut). Phrases that occur only within one longer phrase are dropped. Ranks go by
    score, then by count, then by the phrase's bytes.

    Documents without ``lang`` count for ``und``; a null text has no words. Repeated rows count as often
    as they occur. A table without common phrases gives no rows. Other columns are ignored. The size of
    shards and of the table of common parts affects speed and memory, never the result.
    """
    words = stored(phrase_counts(docs, range(1, 2), shard_words), "words")
    totals = stored(words.groupBy("lang").agg(F.sum("f").alias("n")), "word-totals")
    common = words.filter(F.col("f") >= min_count)
    pairs = stored(phrase_counts(docs, range(2, 3), shard_words, bit_table(common, table_bits)).filter(F.col("f") >= min_count), "pairs")
    found = pairs
    if longest > 2:
        found = found.union(phrase_counts(docs, range(3, longest + 1), shard_words, bit_table(pairs, table_bits)).filter(F.col("f") >= min_count))
    found = stored(found.withColumn("size", F.size(F.split("phrase", " "))), "phrases")

    longer = found.filter("size > 2")
    inner = longer.select("lang", F.explode(F.array(part("phrase", 1, F.col("size") - 1), part("phrase", 2, F.col("size") - 1))).alias("phrase"), "f")
    kept = stored(found.join(inner, ["lang", "phrase", "f"], "left_anti"), "whole-phrases")

    cut = kept.withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
    cut = cut.withColumns({"left": part("phrase", 1, F.col("k")), "right": part("phrase", F.col("k") + 1, F.col("size") - F.col("k"))})
    parts = stored(common.union(found.select("lang", "phrase", "f")), "phrase-parts")
    cut = cut.join(parts.toDF("lang", "left", "l"), ["lang", "left"]).join(parts.toDF("lang", "right", "r"), ["lang", "right"]).join(totals, "lang")
    whole = "cast({} as decimal(19,0))".format
    score = F.expr(f"cast(1000 * cast({whole('f')} * {whole('n')} as decimal(38,0)) div ({whole('l')} * {whole('r')}) as long)")
    lowest = cut.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", F.col("f").alias("a"), "l", "r", "n")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.select("lang", "phrase", "cut.*").withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
