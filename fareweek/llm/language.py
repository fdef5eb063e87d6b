"""Language identification with character n-gram models."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareweek.llm.words import slices
from fareweek.session import stored

UNKNOWN = "und"
ORDER = 4
BLANK = 32


@cache
def letter_table() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def characters(text: str | None) -> np.ndarray:
    """Lower-case letters of a text as code points, with one blank before each word and after the last.

    Empty when the text has no letters.
    """
    codes = np.frombuffer((" " + (text or "").lower() + " ").encode("utf-32-le"), "<u4")
    letter = letter_table()[codes]
    if not letter.any():
        return np.empty(0, np.uint32)
    codes = np.where(letter, codes, BLANK).astype(np.uint32)
    repeated = ~letter & np.concatenate([[False], ~letter[:-1]])
    return codes[~repeated]


def hashes(codes: np.ndarray, order: int) -> np.ndarray:
    """A hash of the ``order`` characters up to each place; blanks stand before the first."""
    padded = np.concatenate([np.full(order - 1, BLANK, np.uint64), codes.astype(np.uint64)])
    value = np.zeros(len(codes), np.uint64)
    for i in range(order):
        value = (value + padded[i : i + len(codes)] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
    return value


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``keys`` and whether each is there."""
    at = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


@dataclass
class Models:
    """Interpolated Kneser-Ney models, a column for each language.

    ``grams[n]`` has the sorted hashes of all n-grams that any language has, and their log
    probabilities; ``contexts[n]`` the sorted hashes of what stands before an n-gram's last
    character, and the logarithm of what is left for n-grams never seen after it.
    """

    languages: list[str]
    grams: dict[int, tuple[np.ndarray, np.ndarray]]
    contexts: dict[int, tuple[np.ndarray, np.ndarray]]
    unseen: float
    sharpness: float = 8.0
    limits: np.ndarray | None = None

    def cross_entropies(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Mean negative log probability per character of the texts that begin at ``starts``."""
        scores = np.zeros((len(codes), len(self.languages)), np.float32)
        left, by_order = np.arange(len(codes)), {n: hashes(codes, n) for n in range(1, ORDER + 1)}
        for n in range(ORDER, 0, -1):
            keys, values = self.grams[n]
            at, there = find(keys, by_order[n][left])
            scores[left[there]] += values[at[there]]
            left = left[~there]
            if n > 1:
                keys, values = self.contexts[n]
                at, there = find(keys, by_order[n - 1][np.maximum(left - 1, 0)])
                scores[left[there]] += values[at[there]]
        scores[left] += self.unseen
        lengths = np.diff(np.append(starts, len(codes)))
        return -np.add.reduceat(scores.astype(np.float64), starts, axis=0) / lengths[:, None]

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Language, score, whether the text fits that language's model, and all cross-entropies."""
        codes = [characters(text) for text in texts]
        known = np.array([len(c) > 0 for c in codes]) & bool(self.languages)
        languages, scores, fits = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        entropies = np.zeros((len(texts), len(self.languages)))
        if known.any():
            lengths = np.array([len(c) for c in codes])[known]
            entropies[known] = self.cross_entropies(np.concatenate(codes), np.cumsum(lengths) - lengths)
            best = entropies.argmin(axis=1)
            likely = np.exp(-self.sharpness * (entropies - entropies.min(axis=1, keepdims=True)))
            scores = np.where(known, 1 / likely.sum(axis=1), 0.0)
            if self.limits is not None:
                fits = known & (entropies.min(axis=1) <= self.limits[best])
            languages = [self.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
        return languages, scores, fits, entropies


def kneser_ney(counts: dict[str, Counter]) -> Models:
    """Models from each language's counts of ``ORDER``-character strings."""
    languages = sorted(counts)
    by_order = {ORDER: [counts[x] for x in languages]}
    for n in range(ORDER - 1, 0, -1):  # shorter strings count the characters seen before them
        by_order[n] = [Counter(gram[1:] for gram in longer) for longer in by_order[n + 1]]
    alphabet = len(set().union(*by_order[1])) + 1 if languages else 1

    grams, contexts, lower = {}, {}, {}
    for n in range(1, ORDER + 1):
        every = sorted(set().union(*by_order[n])) if languages else []
        before = sorted({gram[:-1] for gram in every})
        place = {gram: i for i, gram in enumerate(before)}
        context = np.array([place[gram[:-1]] for gram in every], np.int64)
        values, rest = np.zeros((len(every), len(languages))), np.ones((len(before), len(languages)))
        for column, own in enumerate(by_order[n]):
            seen = np.array([own[gram] for gram in every], np.float64)
            ones, twos = (seen == 1).sum(), (seen == 2).sum()
            discount = ones / (ones + 2 * twos) if ones and twos else 0.5
            total = np.bincount(context, seen, len(before))
            kinds = np.bincount(context, seen > 0, len(before))
            known = total > 0
            rest[known, column] = discount * kinds[known] / total[known]
            below = np.array([lower[gram[1:]][column] for gram in every]) if n > 1 else np.full(len(every), 1 / alphabet)
            direct = np.maximum(seen - discount, 0) / np.maximum(total, 1)[context]
            values[:, column] = direct + rest[context, column] * below
        lower = dict(zip(every, values, strict=True))
        grams[n] = by_hash(every, np.log(values), n)
        contexts[n] = by_hash(before, np.log(rest), n - 1) if n > 1 else None
    return Models(languages, grams, contexts, float(np.log(1 / alphabet)))


def by_hash(strings: list[str], values: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    if not strings:
        return np.empty(0, np.uint64), values.astype(np.float32)
    codes = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    keys = hashes(codes, order)[order - 1 :: order]
    in_order = np.argsort(keys)
    return keys[in_order], values[in_order].astype(np.float32)


def trained(labelled: DataFrame, sample_docs: int = 400, seed: int = 0) -> Models:
    """Models of the languages in ``labelled`` (``text`` and ``lang``).

    At most ``sample_docs`` documents of each language are used, picked by a hash of their text:
    three quarters for the models, the rest to calibrate scores and to set, for each language, the
    cross-entropy that all but a hundredth of its own documents stay under.
    """
    texts = labelled.filter("text is not null and lang is not null").select("lang", "text", F.xxhash64(F.lit(seed), "text").alias("pick"))
    first = Window.partitionBy("lang").orderBy("pick")
    picked = texts.select("lang", "pick").distinct().withColumn("place", F.row_number().over(first)).filter(F.col("place") <= sample_docs)
    sample = stored(texts.join(F.broadcast(picked), ["lang", "pick"]).dropDuplicates(["lang", "pick"]), "language-sample")

    def count(batches):
        for batch in batches:
            found: dict[str, Counter] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                letters = " " * (ORDER - 1) + characters(text).astype("<u4").tobytes().decode("utf-32-le")
                found.setdefault(lang, Counter()).update(letters[i : i + ORDER] for i in range(len(letters) - ORDER + 1))
            rows = [(lang, gram, n) for lang, grams in found.items() for gram, n in grams.items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], ["lang", "gram", "n"])

    learned = sample.filter("place % 4 <> 0").select("lang", "text").mapInArrow(count, "lang string, gram string, n long")
    counts: dict[str, Counter] = {}
    for row in learned.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toLocalIterator():
        counts.setdefault(row.lang, Counter())[row.gram] = row.n
    models = kneser_ney(counts)

    def measure(batches):
        for batch in batches:
            texts = batch.column(1).to_pylist()
            languages, _, _, entropies = models.predict(texts)
            known = [i for i, found in enumerate(languages) if found != UNKNOWN]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(known, pa.int64())), pa.array([entropies[i].tolist() for i in known], pa.list_(pa.float64()))],
                ["lang", "entropies"],
            )

    held = sample.filter("place % 4 = 0").filter(F.col("lang").isin(models.languages))
    measured = held.select("lang", "text").mapInArrow(measure, "lang string, entropies array<double>").collect()
    if measured:
        own = np.array([models.languages.index(row.lang) for row in measured])
        entropies = np.array([row.entropies for row in measured])
        right = entropies[np.arange(len(own)), own]

        def misfit(sharpness: float) -> float:
            likely = np.exp(-sharpness * (entropies - right[:, None])).sum(axis=1)
            return float(np.log(np.minimum(likely, 1e12)).mean())

        models.sharpness = min((2.0**k for k in range(7)), key=misfit)
        limits = [np.quantile(right[own == i], 0.99) if (own == i).any() else np.inf for i in range(len(models.languages))]
        models.limits = np.array(limits)
    return models


def identified(docs: DataFrame, models: Models) -> DataFrame:
    """``docs`` less their text, with ``lang_pred``, ``score`` and ``fits``.

    The language is that of the lowest cross-entropy per character over the whole text. ``score``
    is its calibrated share among all languages. ``fits`` is false when the text is less likely
    than nearly all documents of that language: other languages and noise are told apart so.

    A null text, or one without a letter, gets the language "und", score 0 and ``fits`` false.
    Repeated rows get equal results. An empty table stays empty. Columns named like an added one
    are replaced.
    """
    added = "lang_pred string, score double, fits boolean"

    def predict(batches):
        for batch in batches:
            for rows in slices(batch, 200):
                languages, scores, fits, _ = models.predict(rows.column(0).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [rows.column(1), pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(fits, pa.bool_())],
                    ["own", "lang_pred", "score", "fits"],
                )

    kept = [c for c in docs.columns if c not in ("text", "lang_pred", "score", "fits")]
    rows = docs.select("text", F.struct(*kept).alias("own"))
    schema = f"own {rows.schema['own'].dataType.simpleString()}, {added}"
    return rows.mapInArrow(predict, schema).select("own.*", "lang_pred", "score", "fits")
