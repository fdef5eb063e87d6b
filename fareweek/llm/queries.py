"""Each operator applied to the whole of its table in a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareweek.llm.clustering import clustered
from fareweek.llm.collocations import collocations
from fareweek.llm.language import identified, trained
from fareweek.llm.licenses import known_licenses, license_matches
from fareweek.llm.mixing import mix
from fareweek.llm.packing import pack
from fareweek.llm.quality import COUNTS, judged
from fareweek.llm.repeated_lines import without_repeated_runs
from fareweek.llm.sentence_pieces import with_decoded_text, with_piece_ids
from fareweek.llm.simhash import near_duplicates
from fareweek.llm.token_shards import read_token_shards, write_token_shards
from fareweek.llm.url_filter import HostRule, judge_urls
from fareweek.session import run_dir

#: Hosts and paths with a settled verdict.
HOST_RULES = [
    HostRule("allow", "com"),
    HostRule("block", "example.com", "/en/"),
    HostRule("allow", "www.example.com", "/en/"),
    HostRule("block", "net", "/es/"),
    HostRule("block", "net", "/fr/"),
]
#: The tree that documents are mixed over. Length stands for the domain, which documents do not name.
MIX_LEVELS = ["case when length(text) >= 10000 then 'long' when length(text) >= 1000 then 'article' else 'note' end", "lang", "source"]
MIX_WEIGHTS = {MIX_LEVELS[0]: {"long": 3.0, "article": 5.0, "note": 2.0}, "lang": {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 1.0}}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    """The tokenizer that packing and token files use, in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pieces of packed sequences of 2048 ids, each with a checksum in place of its ids."""
    pieces = pack(docs, tokenizer_path(), sequence_length=2048, end_id=1)
    checked = pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
    return checked.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    return packed_pieces(table(spark, folder, "documents"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids as token files, read the files back and describe each document."""
    path = run_dir(spark, "token-files")
    write_token_shards(table(spark, folder, "documents"), path, tokenizer_path(), end_id=2)
    back = read_token_shards(spark, path)
    return back.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of 3-word shingles are within 2 bits."""
    return near_duplicates(table(spark, folder, "documents"), shingle_words=3, max_bits=2)


def documents_without_repeated_runs(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, less the later copies of line runs of 50 words or more."""
    return without_repeated_runs(table(spark, folder, "documents"), min_words=50)


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Known licence texts and notices in all documents."""
    return license_matches(table(spark, folder, "documents"), known_licenses(spark))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of four fifths of the corpus's words, by weight of length, language and source."""
    return mix(table(spark, folder, "documents"), MIX_LEVELS, MIX_WEIGHTS, share=0.8, epochs=2)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    counts = [name for name in COUNTS if name != "n_doubled_words"]
    docs = judged(table(spark, folder, "documents").select("doc_id", "text"), counts=counts)
    return docs.select("doc_id", *counts, "base_failed", "kept")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on all pages; low quality or toxic labels tell unwanted pages."""
    labels = table(spark, folder, "labels")
    unwanted = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labels = labels.select(F.col("doc_id").alias("page_id"), unwanted.alias("unwanted"))
    return judge_urls(table(spark, folder, "pages"), labels, HOST_RULES)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the three quarters that are not held out."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    models = trained(docs.filter(~held_out).select("text", "lang"))
    found = identified(docs.select("doc_id", "text"), models)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "fits")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best phrases of each language that occur 100 times or more in all documents."""
    return collocations(table(spark, folder, "documents"), min_count=100, longest=5, most=2000)


def piece_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded to SentencePiece ids and decoded again, each described by checksums."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = with_piece_ids(table(spark, folder, "documents").select("doc_id", "text"), model)
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    described = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), "ids")
    decoded = with_decoded_text(described, model)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All usable embeddings in 40 clusters, found in 5 rounds."""
    found = clustered(table(spark, folder, "embeddings"), "vec_id", "embedding", size=64, clusters=40, rounds=5, scale=256, seed=2)
    centroid = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.withColumn("centroid_sha256", F.sha2(centroid, 256)).drop("centroid")
