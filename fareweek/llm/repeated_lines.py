"""Removal of runs of lines that a corpus holds more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareweek.session import stored

DOC = ["doc_id", "text_hash"]


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines with words that occur more than once: document, line number, words and two hashes.

    ``place`` counts the document's lines with words, so blank lines do not interrupt a run.
    Wholly equal rows give their lines once.
    """
    words = F.size(F.split(F.trim(F.regexp_replace("line", r"\s+", " ")), " "))
    lines = (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.split("text", "\n").alias("lines"))
        .select(*DOC, F.posexplode(F.filter(F.transform("lines", lambda x, i: F.struct(x.alias("line"), i.alias("line_no"))), lambda x: x["line"].rlike(r"\S"))).alias("place", "x"))
        .select(*DOC, "place", "x.line_no", "x.line")
        .select(*DOC, "place", "line_no", words.alias("words"), F.xxhash64("line").alias("h"), F.xxhash64(F.lit(1), "line").alias("g"))
    )
    # Stored, so that Spark can split the join where a line is part of most documents.
    repeated = stored(lines.groupBy("h", "g").count().filter("count > 1").drop("count"), "common-lines")
    return lines.join(repeated, ["h", "g"]).dropDuplicates([*DOC, "place"])


def runs(lines: DataFrame, min_words: int) -> DataFrame:
    """Shortest runs of at least ``min_words`` words from each line on and up to each line.

    A run is named by prefix doubling: the name of ``2^(k+1)`` lines is made of the names of its
    two halves, and a run of any length of the names of the two powers of two that cover it.
    Suffixes with equal names for their first lines form one interval of a suffix array.
    """
    document = Window.partitionBy(*DOC)
    in_order = document.orderBy("place")
    lines = lines.withColumn("stretch", F.col("place") - F.row_number().over(in_order))
    stretch = Window.partitionBy(*DOC, "stretch")
    in_order = stretch.orderBy("place")
    levels = max(1, min_words.bit_length())
    for k in range(levels):
        far = 1 << k
        if k:
            half = far >> 1
            for name in "hg":
                before = F.col(f"{name}{k - 1}")
                lines = lines.withColumn(f"{name}{k}", F.xxhash64(before, F.lead(before, half).over(in_order)))
        else:
            lines = lines.withColumns({"h0": F.col("h"), "g0": F.col("g")})
    tails = {f"{name}{k}_up_to": F.lag(f"{name}{k}", (1 << k) - 1).over(in_order) for k in range(levels) for name in "hg"}
    lines = lines.withColumns(tails | {"after": F.sum("words").over(in_order)})
    lines = lines.withColumn("before", F.col("after") - F.col("words"))

    def names(kind: str) -> Column:
        return F.array(*[F.struct(F.col(f"h{k}{kind}").alias("h"), F.col(f"g{k}{kind}").alias("g")) for k in range(levels)])

    onward = stretch.orderBy("before").rangeBetween(0, min_words - 1)
    back = stretch.orderBy("after").rangeBetween(1 - min_words, 0)
    spans = []
    for frame, is_onward in ((onward, True), (back, False)):
        spans.append(
            lines.select(
                *DOC,
                F.lit(is_onward).alias("onward"),
                F.count("*").over(frame).alias("length"),
                F.sum("words").over(frame).alias("run_words"),
                F.first("place").over(frame).alias("start"),
                F.first(names("")).over(frame).alias("heads"),
                F.last(names("_up_to")).over(frame).alias("tails"),
            )
            .filter(F.col("run_words") >= min_words)
            .withColumn("k", F.floor(F.log2("length")).cast("int"))
            .select(*DOC, "onward", "start", "length", F.col("heads")[F.col("k")].alias("head"), F.col("tails")[F.col("k")].alias("tail"))
        )
    return spans[0].union(spans[1])


def later_copies(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``removed``: the sorted line numbers of each document that belong to later copies of runs."""
    lines = stored(repeated_lines(docs), "repeated-lines")
    found = stored(runs(lines, min_words), "line-runs")
    key = ["onward", "length", "head", "tail"]
    place = F.struct(*DOC, "start")
    firsts = found.groupBy(*key).agg(F.min(place).alias("first"), F.count("*").alias("copies")).filter("copies > 1")
    firsts = stored(firsts, "first-runs")  # so that the join can be split at a run of most documents
    covered = (
        found.join(firsts, key)
        .filter(place > F.col("first"))
        .groupBy(*DOC, "start")
        .agg(F.max("length").alias("length"))
        .select(*DOC, F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("place"))
        .distinct()
    )
    same = [covered[c].eqNullSafe(lines[c]) for c in [*DOC, "place"]]
    return lines.join(covered, same, "left_semi").groupBy(*DOC).agg(F.sort_array(F.collect_set("line_no")).alias("removed"))


def without_repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with later copies of repeated line runs cut from ``text``, and ``lines_removed``.

    A line goes when it lies in a run of consecutive lines with at least ``min_words`` words that
    also starts at an earlier place of the corpus: in a document with a smaller ``doc_id`` or
    further up in the same one. The first copy stays. Shorter repeats stay, and so do blank lines.

    Null and empty texts stay as they are. Rows without a ``doc_id`` come before all others; rows
    that share a ``doc_id`` are ordered by a hash of their text, and wholly equal rows are treated
    as one document. An empty table stays empty. Other columns are kept, also one named
    ``lines_removed``, which is replaced.
    """
    cuts = later_copies(docs.select(F.col("doc_id"), F.col("text")), min_words)
    cuts = cuts.select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"), F.col("removed").alias("_removed"))
    same = docs["doc_id"].eqNullSafe(cuts["_doc_id"]) & (F.xxhash64(docs["text"]) == cuts["_text_hash"])
    kept = """
        array_join(flatten(transform(
          sequence(0, size(_removed)),
          k -> slice(_lines,
                     if(k = 0, 1, _removed[k - 1] + 2),
                     if(k = size(_removed), size(_lines), _removed[k]) - if(k = 0, 0, _removed[k - 1] + 1))
        )), '\n')
    """
    joined = docs.join(cuts, same, "left")
    joined = joined.withColumn("_lines", F.when(F.col("_removed").isNotNull(), F.split("text", "\n")))
    return joined.withColumns(
        {
            "text": F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.expr(kept)),
            "lines_removed": F.coalesce(F.size("_removed"), F.lit(0)),
        }
    ).drop("_doc_id", "_text_hash", "_removed", "_lines")
