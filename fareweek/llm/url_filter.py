"""Verdicts on web pages by their URLs: given host rules, then rules mined from labelled pages."""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareweek.operators.lookup import look_up
from fareweek.session import stored

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: The item that marks a labelled page as unwanted among the tokens of its URL.
UNWANTED = "unwanted"


@dataclass(frozen=True)
class HostRule:
    """Applies to ``host`` and its subdomains where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both empty without a ``://`` in ``url``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    host = F.translate(F.regexp_extract(url, parts, 1), UPPER, UPPER.lower())
    return pages.withColumns({"host": host, "path": F.regexp_extract(url, parts, 2)})


def longest_rule(rules: list[HostRule]) -> Column:
    """The text of the longest rule that fits ``host`` and ``path``, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: len(rule.text)):
        fits = (F.col("host") == rule.host) | F.endswith("host", F.lit(f".{rule.host}"))
        found = F.when(fits & F.startswith("path", F.lit(rule.path)), rule.text).otherwise(found)
    return found


def url_tokens() -> Column:
    """What rules combine: all levels of a URL's host, words of its path, query keys and values.

    Words of folders, words of the last part of the path and its file ending are told apart.
    """
    levels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(levels)), lambda n: F.array_join(F.slice(levels, -n, n), "."))
    last = F.regexp_extract("path", r"(?s)([^/]*)$", 1)
    query = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^[^?#]*\?([^#]*)", 1)
    fields = F.split(query, "&")

    def words(text: Column) -> Column:
        return F.split(text, r"[^\p{L}\p{N}]+")

    parts = {
        "host": F.when(F.col("host") != "", hosts).otherwise(F.array().cast("array<string>")),
        "folder": words(F.regexp_extract("path", r"(?s)^(.*)/", 1)),
        "word": words(F.regexp_replace(last, r"\.[A-Za-z0-9]+$", "")),
        "ending": F.array(F.regexp_extract(last, r"\.([A-Za-z0-9]+)$", 1)),
        "query": F.transform(fields, lambda x: F.substring_index(x, "=", 1)),
        "value": F.filter(fields, lambda x: x.rlike("(?s)=.")),
    }
    tokens = [F.transform(F.array_remove(found, ""), lambda x, kind=kind: F.concat(F.lit(f"{kind}:"), x)) for kind, found in parts.items()]
    return F.sort_array(F.array_distinct(F.concat(*tokens)))


def only_tokens(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """``rows`` with ``tokens`` reduced to those in ``kept (token)``, a small table."""
    known = kept.agg(F.collect_set("token").alias("_kept"))
    return rows.crossJoin(F.broadcast(known)).withColumn("tokens", F.array_intersect("tokens", "_kept")).drop("_kept")


def mined_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """``tokens``, ``support`` and ``confidence`` of token combinations that mark unwanted pages.

    ``labelled`` has ``tokens`` and the boolean ``unwanted``. A rule needs ``min_support`` of all
    labelled pages, two at least, and an unwanted share of ``min_confidence``. A combination that only adds tokens
    to another rule is dropped. Tokens below ``min_support`` can be in no rule and are removed first.
    """
    labelled = stored(labelled.select("tokens", "unwanted"), "labelled-urls")
    n_pages = labelled.count()
    least = max(2, ceil(min_support * n_pages))
    frequent = labelled.select(F.explode("tokens").alias("token")).groupBy("token").count().filter(F.col("count") >= least)
    labelled = only_tokens(labelled, frequent)
    baskets = labelled.select(F.when(F.col("unwanted"), F.array_append("tokens", F.lit(UNWANTED))).otherwise(F.col("tokens")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(1, n_pages)), minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.filter(F.col("consequent") == F.array(F.lit(UNWANTED)))
    rules = rules.select(F.sort_array("antecedent").alias("tokens"), "support", "confidence")
    wider = rules.select(F.col("tokens").alias("fewer"), F.col("fewer")[0].alias("token"))
    narrower = (
        rules.select("tokens", F.explode("tokens").alias("token"))
        .join(wider, "token")
        .filter((F.size("fewer") < F.size("tokens")) & (F.size(F.array_except("fewer", "tokens")) == 0))
    )
    return rules.join(narrower.select("tokens").distinct(), "tokens", "left_anti")


def matching_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """The most confident mined rule for each distinct ``tokens`` of ``pages`` that has one.

    An inverted index finds it: each rule is filed under one of its tokens, each token set looks up
    its tokens, and only rules found that way are compared in full.
    """
    index = rules.select(F.element_at("tokens", -1).alias("token"), F.col("tokens").alias("pattern"), "confidence")
    found = (
        pages.select("tokens").distinct()
        .select("tokens", F.explode("tokens").alias("token"))
        .join(index, "token")
        .filter(F.size(F.array_except("pattern", "tokens")) == 0)
    )
    best = F.max_by(F.array_join("pattern", " "), F.struct("confidence", F.array_join("pattern", " ")))
    return found.groupBy("tokens").agg(best.alias("mined_rule"), F.max("confidence").alias("confidence"))


def judge_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: list[HostRule],
    min_support: float = 0.002,
    min_confidence: float = 0.6,
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence`` of every page.

    The longest host rule that fits decides. Without one, a page is blocked when its URL has a
    token combination mined from ``labels`` (``page_id`` and the boolean ``unwanted``), else allowed.

    A null URL, or one without ``://``, has an empty host and path and is allowed unless a mined
    rule fits. Labels of unknown pages or without a value are not used; of repeated labels or
    pages each row counts. Without labels no rule is mined. An empty table gives no rows.
    """
    parsed = with_host_and_path(pages.select("page_id", "url"))
    parsed = parsed.withColumn("tokens", url_tokens()).select("page_id", "host", "path", "tokens")
    known = labels.select("page_id", "unwanted").filter("unwanted is not null")
    mined = stored(mined_rules(parsed.join(known, "page_id"), min_support, min_confidence), "url-rules")
    parsed = stored(only_tokens(parsed, mined.select(F.explode("tokens").alias("token"))), "page-tokens")
    found = stored(matching_rules(parsed, mined), "page-rules")
    verdicts = F.create_map(*[F.lit(x) for rule in rules for x in (rule.text, rule.verdict)]) if rules else None
    # Most pages have no token of any rule, so they share one key.
    judged = look_up(parsed, found, "tokens").withColumn("rule", longest_rule(rules))
    by_method = F.when(F.col("mined_rule").isNotNull(), "block").otherwise("allow")
    verdict = F.coalesce(verdicts[F.col("rule")], by_method) if rules else by_method
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "mined_rule", "confidence")
