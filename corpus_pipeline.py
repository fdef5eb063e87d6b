"""From raw documents to packed training sequences, one written table after another.

``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``; further columns are carried along, and ``n_chars``
is kept up to date where it exists. Documents without words go in the first stage, so null and empty texts reach no
other. Of repeated rows one is left after near-duplicate removal. An empty table gives no pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareweek.llm.mixing import mix
from fareweek.llm.quality import passing
from fareweek.llm.queries import MIX_LEVELS, MIX_WEIGHTS, packed_pieces
from fareweek.llm.repeated_lines import without_repeated_runs
from fareweek.llm.simhash import one_of_each_group
from fareweek.session import stored


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return passing(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without later copies of line runs; those with nothing left go."""
    cut = without_repeated_runs(docs, min_words=50)
    left = cut.filter("lines_removed = 0 or text rlike '[^\\\\s]'")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints of 3-word shingles are within 2 bits."""
    return one_of_each_group(docs, shingle_words=3, max_bits=2)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of four fifths of the words, by weight of length, language and source, each once."""
    return mix(docs, MIX_LEVELS, MIX_WEIGHTS, share=0.8, epochs=1).select(*docs.columns)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of packed sequences."""
    return packed_pieces(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("SimHash near-dedup", near_dedup),
    ("mixing sources to target weights", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; each stage reads what the one before wrote."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus")
    return docs
