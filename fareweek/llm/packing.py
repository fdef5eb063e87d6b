"""Packing documents into fixed-length training sequences."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareweek.llm.offsets import with_global_offset
from fareweek.llm.words import slices, word_encoder
from fareweek.session import stored

TOKENS = "part int, doc_id long, before long, n_tokens long, ids binary"


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Each document's ids with ``end_id`` appended, its part and the part's ids before it."""
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches):
        part, before = TaskContext.get().partitionId(), 0
        encoder = word_encoder(tokenizer_path)
        for batch in batches:
            for rows in slices(batch):
                ids = [encoder.encode(text) + end for text in rows.column(1).to_pylist()]
                counts = np.array([len(x) // 4 for x in ids], np.int64)
                starts = before + np.cumsum(counts) - counts
                before += int(counts.sum())
                parts = np.full(len(ids), part, np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(parts), rows.column(0), pa.array(starts), pa.array(counts), pa.array(ids, pa.binary())],
                    ["part", "doc_id", "before", "n_tokens", "ids"],
                )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(encode, TOKENS)


def pack(docs: DataFrame, tokenizer_path: str, sequence_length: int = 2048, end_id: int = 1) -> DataFrame:
    """Concatenate all documents' ids and cut the whole into sequences of ``sequence_length``.

    Returns a row per piece, a document's share of one sequence: ``doc_id``, ``start`` (its
    document's ids before it), ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens`` (with the end id), ``sequence_id`` and ``offset`` (its place there). Sequences
    are full but for the last one.

    Documents keep the order in which they are read. The first pass writes ids with running totals
    per partition; the partitions' totals then give each document its place in the whole. A
    document that crosses a border gets a piece on each side, so no text is moved to pack it.

    A null or empty text is the end id alone. Rows with a null or repeated ``doc_id`` are documents
    of their own. An empty table gives no pieces. Other columns are ignored.
    """
    placed = with_global_offset(
        stored(tokenized(docs, tokenizer_path, end_id), "packing"), "part", "n_tokens", "before"
    )
    size = sequence_length
    pieces = f"""
        transform(
          sequence(before div {size}, (before + n_tokens - 1) div {size}),
          s -> named_struct(
            'sequence_id', s,
            'start', greatest(s * {size} - before, 0L),
            'end', least((s + 1) * {size} - before, n_tokens),
            'ids', substring(ids, int(4 * greatest(s * {size} - before, 0L)) + 1,
                             int(4 * (least((s + 1) * {size} - before, n_tokens) - greatest(s * {size} - before, 0L))))))
    """
    return (
        placed.select("doc_id", F.col("n_tokens").alias("doc_tokens"), "before", F.explode(F.expr(pieces)).alias("p"))
        .select(
            "doc_id",
            "p.start",
            (F.col("p.end") - F.col("p.start")).alias("length"),
            "p.ids",
            "doc_tokens",
            "p.sequence_id",
            (F.col("before") + F.col("p.start") - F.col("p.sequence_id") * size).alias("offset"),
        )
    )
