"""Token files: documents' ids in order, each compressed alone against a shared dictionary.

A folder holds two Parquet tables. ``blocks`` has runs of documents in ascending ``doc_id``: the
compressed ids one after another in ``data``, with every document's end in ``ends``, so that one
document is read by slicing and unpacking its own bytes only. ``dictionary`` has the bytes that all
documents of the folder were compressed with; each block names the dictionary by its hash.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareweek.llm.offsets import with_global_offset
from fareweek.llm.words import slices, word_encoder

BLOCKS = """part int, block int, before long, n_tokens long, first_doc_id long, last_doc_id long,
    dictionary string, doc_ids array<long>, counts array<long>, ends array<long>, data binary"""


def trained_dictionary(
    docs: DataFrame, tokenizer_path: str, sample_docs: int = 1000, sample_bytes: int = 1 << 15, size: int = 1 << 16
) -> bytes:
    """A compression dictionary for id arrays; empty when there is too little to learn from.

    It learns from ``sample_docs`` documents picked by a hash of ``doc_id``, of each the first
    ``sample_bytes`` of its ids. The dictionary affects only the size of the files.
    """

    def encode(batches):
        encoder = word_encoder(tokenizer_path)
        for batch in batches:
            ids = [encoder.encode(text)[:sample_bytes] for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], ["ids"])

    order = F.xxhash64("doc_id")
    first = [row.pick for row in docs.select(order.alias("pick")).orderBy("pick").limit(sample_docs).collect()]
    picked = docs.filter(order.isin(first)).select(F.col("text").cast("binary")).limit(sample_docs)
    samples = [bytes(row.ids) for row in picked.mapInArrow(encode, "ids binary").collect() if len(row.ids) >= 8]
    if len(samples) < 10 or sum(map(len, samples)) < 10 * 1024:
        return b""
    size = min(size, sum(map(len, samples)) // 10)
    return zstandard.train_dictionary(size, samples, k=256, d=8).as_bytes()


def packer(dictionary: bytes):
    shared = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
    return zstandard.ZstdCompressor(level=3, **shared).compress


def unpacker(dictionary: bytes):
    shared = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
    return zstandard.ZstdDecompressor(**shared).decompress


def write_token_shards(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2, block_docs: int = 500
) -> None:
    """Write every document's ids, ``end_id`` appended, to the new folder ``path``.

    A null or empty text is the end id alone. Rows without a ``doc_id`` come first; rows that share
    one follow each other. Blocks hold at most ``block_docs`` documents. An empty table gives files
    without blocks. Other columns are ignored.
    """
    spark = docs.sparkSession
    dictionary = trained_dictionary(docs, tokenizer_path)
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, dictionary)], "dictionary string, data binary").write.parquet(f"{path}/dictionary")
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches):
        part, before, block = TaskContext.get().partitionId(), 0, 0
        encoder, compress = word_encoder(tokenizer_path), packer(dictionary)
        for batch in batches:
            for rows in slices(batch, block_docs):
                ids = [encoder.encode(text) + end for text in rows.column(1).to_pylist()]
                counts = [len(x) // 4 for x in ids]
                frames = [compress(x) for x in ids]
                doc_ids = rows.column(0).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "part": part,
                            "block": block,
                            "before": before,
                            "n_tokens": sum(counts),
                            "first_doc_id": doc_ids[0],
                            "last_doc_id": doc_ids[-1],
                            "dictionary": name,
                            "doc_ids": doc_ids,
                            "counts": counts,
                            "ends": np.cumsum([len(x) for x in frames]).tolist(),
                            "data": b"".join(frames),
                        }
                    ],
                    schema=BLOCK_SCHEMA,
                )
                before, block = before + sum(counts), block + 1

    in_order = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
    )
    in_order.mapInArrow(encode, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


BLOCK_SCHEMA = pa.schema(
    [
        ("part", pa.int32()),
        ("block", pa.int32()),
        ("before", pa.int64()),
        ("n_tokens", pa.int64()),
        ("first_doc_id", pa.int64()),
        ("last_doc_id", pa.int64()),
        ("dictionary", pa.string()),
        ("doc_ids", pa.list_(pa.int64())),
        ("counts", pa.list_(pa.int64())),
        ("ends", pa.list_(pa.int64())),
        ("data", pa.binary()),
    ]
)


def read_token_shards(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of the token files: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian unsigned 32-bit
    integers. With ``doc_ids``, only blocks that can hold them are read and only those documents
    are unpacked.
    """
    (known,) = spark.read.parquet(f"{path}/dictionary").collect()
    name, dictionary = known["dictionary"], bytes(known["data"])
    blocks = with_global_offset(spark.read.schema(BLOCKS).parquet(f"{path}/blocks"), "part", "n_tokens", "before")
    wanted = None if doc_ids is None else frozenset(doc_ids)
    if wanted is not None:
        inside = F.lit(False)
        for doc_id in wanted:
            inside |= F.lit(doc_id).between(F.col("first_doc_id"), F.col("last_doc_id"))
        blocks = blocks.filter(inside | F.col("first_doc_id").isNull())

    def decode(batches):
        decompress = unpacker(dictionary)
        for batch in batches:
            for block in (row for rows in slices(batch, 1) for row in rows.to_pylist()):
                if block["dictionary"] != name:
                    raise ValueError(f"block needs dictionary {block['dictionary']}, the folder has {name}")
                start, begin, out = block["before"], 0, []
                for doc_id, count, end in zip(block["doc_ids"], block["counts"], block["ends"], strict=True):
                    if wanted is None or doc_id in wanted:
                        out.append((doc_id, start, count, decompress(block["data"][begin:end])))
                    start, begin = start + count, end
                if out:
                    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                    columns = [pa.array(values, kind) for values, kind in zip(zip(*out, strict=True), kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    needed = blocks.select("before", "dictionary", "doc_ids", "counts", "ends", "data")
    return needed.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
