"""Quality rules for documents, evaluated cheapest rejection first."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Space and the control characters from tab to carriage return.
BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
NOT_BLANK = r"[^\x20\x09-\x0D]"
#: Words of a window whose repetition counts.
WINDOW = 5


def whole_text() -> Column:
    return F.coalesce("text", F.lit(""))


def words() -> Column:
    """The text cut at blanks; a null text has no words."""
    return F.array_remove(F.split(F.translate(whole_text(), BLANKS, " " * len(BLANKS)), " "), "")


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def count_without(characters: str) -> Column:
    return F.length(F.translate(whole_text(), characters, "")).cast("long")


def repeated_lines() -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(whole_text(), "\n"), lambda line: line.rlike(NOT_BLANK))
    return with_value(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words() -> Column:
    """Words inside 5-word windows that the text holds more than once.

    Windows are compared by hash. Only texts with a repeated window sort their windows to find the
    places; each repeated window adds the words that the one before left out.
    """

    def windows(text_words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(text_words) - (WINDOW - 1))
        hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(text_words, i, WINDOW)))
        return F.when(F.size(text_words) >= WINDOW, hashes)

    def places(in_order: Column) -> Column:
        def repeats(x: Column, k: Column) -> Column:
            after = (k > 0) & (in_order[k - 1]["w"] == x["w"])
            return after | ((k < F.size(in_order) - 1) & (in_order[k + 1]["w"] == x["w"]))

        return F.array_sort(F.transform(F.filter(in_order, repeats), lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        added = F.transform(starts, lambda p, k: F.when(k == 0, WINDOW).otherwise(F.least(F.lit(WINDOW), p - starts[k - 1])))
        return F.aggregate(added, F.lit(0).cast("long"), lambda total, n: total + n)

    def count(hashes: Column) -> Column:
        in_order = F.array_sort(F.transform(hashes, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        repeated = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(repeated, with_value(in_order, lambda x: with_value(places(x), covered)))

    return F.coalesce(with_value(with_value(words(), windows), count), F.lit(0).cast("long"))


def doubled_words() -> Column:
    """Words equal to the word before."""
    return with_value(words(), lambda x: F.size(F.filter(x, lambda word, i: (i > 0) & (x[i - 1] == word)))).cast("long")


#: What rules can count.
COUNTS: dict[str, Callable[[], Column]] = {
    "n_words": lambda: F.size(words()).cast("long"),
    "word_chars": lambda: count_without(BLANKS),
    "n_symbols": lambda: F.length(whole_text()) - count_without(SYMBOLS),
    "n_dup_lines": repeated_lines,
    "n_repeat_words": repeated_words,
    "n_doubled_words": doubled_words,
}


def measured(docs: DataFrame, counts: Iterable[str] = tuple(COUNTS)) -> DataFrame:
    """``docs`` with the named counts; a column that has a count's name is replaced."""
    return docs.withColumns({name: COUNTS[name]() for name in counts})


@dataclass(frozen=True)
class Rule:
    """``rejects`` is SQL over the ``counts``; where it is true the document is rejected."""

    name: str
    counts: tuple[str, ...]
    rejects: str


#: Rejected whatever else holds: too short, or over a fifth of the words repeated.
BASE = (
    Rule("few_words", ("n_words",), "n_words < 10"),
    Rule("repeated_words", ("n_words", "n_repeat_words"), "100 * n_repeat_words > 20 * n_words"),
)
#: Word lengths, symbols, doubled words and repeated lines far outside those of prose.
PROSE = (
    Rule("word_length", ("n_words", "word_chars"), "word_chars < 2 * n_words or word_chars > 20 * n_words"),
    Rule("symbols", ("n_words", "n_symbols"), "10 * n_symbols > n_words"),
    Rule("doubled_words", ("n_words", "n_doubled_words"), "5 * n_doubled_words > n_words"),
    Rule("repeated_lines", ("n_words", "n_dup_lines"), "n_dup_lines > 3 and 10 * n_dup_lines > n_words"),
)


def by_rejection_rate(
    docs: DataFrame, rules: tuple[Rule, ...], sample_docs: int = 1000, longest: int = 20_000
) -> tuple[Rule, ...]:
    """``rules`` by the documents that they reject per second, the best first.

    Each rule runs alone, with the counts that it needs, on a sample: the first ``sample_docs`` documents of at
    most ``longest`` characters. Spark reads only as many partitions as that takes, and the sample's size is
    bounded however large the table. The order decides how soon a document's evaluation ends, never the verdict.
    """
    texts = docs.select("text").filter(F.length("text") <= longest).take(sample_docs)
    if not texts:
        return rules
    sample = docs.sparkSession.createDataFrame(texts, "text string").cache()
    rates = {}
    sample.count()
    for rule in rules:
        began = time.perf_counter()
        rejected = measured(sample, rule.counts).filter(rule.rejects).count()
        rates[rule] = rejected / (time.perf_counter() - began)
    sample.unpersist()
    return tuple(sorted(rules, key=lambda rule: -rates[rule]))


def judged(
    docs: DataFrame, base: tuple[Rule, ...] = BASE, rules: tuple[Rule, ...] = PROSE, counts: Iterable[str] = tuple(COUNTS)
) -> DataFrame:
    """``docs`` with ``counts``, ``base_failed`` (a base rule rejects it) and ``kept`` (no rule does).

    Counts that only ``rules`` need are made for the documents that base and earlier rules let through,
    and left out of the result. ``counts`` must hold those of the base rules.

    Null and empty texts have no words, so the base rules reject them. Every row is judged alone,
    repeated rows alike. An empty table stays empty. Columns named like an added one are replaced.
    """
    wanted = list(counts)
    failed = reduce(Column.__or__, [F.expr(rule.rejects) for rule in base])
    left = measured(docs, wanted).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed"))
    own = {name: f"_own_{name}" for name in docs.columns if name in COUNTS and name not in wanted}
    left, made = left.withColumnsRenamed(own), set(wanted)
    for rule in by_rejection_rate(docs, rules):
        late = [name for name in rule.counts if name not in made]
        left = left.withColumns({name: F.when(F.col("kept"), COUNTS[name]()) for name in late}) if late else left
        left = left.withColumn("kept", F.col("kept") & ~F.expr(rule.rejects))
        made |= set(late)
    return left.drop(*made.difference(wanted)).withColumnsRenamed({new: old for old, new in own.items()})


def passing(docs: DataFrame, rules: tuple[Rule, ...] = BASE + PROSE) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with their own columns.

    A cascade: counts that a later rule needs are made only for what earlier rules let through.
    Each step is a generator that gives one row or none, as the optimizer would merge plain
    filters and count again wherever a rule mentions a count.
    """
    left, known = docs.select("text", F.struct("*").alias("_own")), set()
    for rule in by_rejection_rate(docs, rules):
        left = measured(left, [name for name in rule.counts if name not in known])
        known |= set(rule.counts)
        left = left.select(F.inline(F.when(~F.expr(rule.rejects), F.array(F.struct("*")))))
    return left.select("_own.*")
