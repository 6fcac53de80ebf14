"""Token ids of documents in Parquet files that allow selective reads.

A dataset is a folder of shards, one file each, in ascending document order.
Token ids are a dictionary-encoded list column; positions are delta encoded.
Small pages with page indexes let a reader that filters on a document or on a
token position decode only the pages it needs, and a reader of the metadata
skips the ids altogether.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lablake.llm.tokenizer_files import ByteLevelEncoder
from lablake.llm.words import blocks, text_column

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 128 << 10
PAGE_ROWS = 2000

_LAYOUT = {
    "compression": "zstd",
    "parquet.block.size": str(ROW_GROUP_BYTES),
    "parquet.page.size": str(PAGE_BYTES),
    "parquet.page.row.count.limit": str(PAGE_ROWS),
    # Version 2 pages encode integers that have no dictionary as deltas.
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#shard_start": "false",
}
_SCHEMA = "doc_id long, shard int, shard_start long, n_tokens long, tokens array<int>"


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int,
                 id_column: str = "doc_id", text_column_name: str = "text") -> None:
    """Encode every text with a byte-level tokenizer file and write the dataset to a new folder.

    Each document's ids are followed by `end_id`; a null or empty text has that
    id alone.  Repeated document ids are kept as separate rows, ordered by a
    hash of their texts; null ids come first.  Other columns aren't written.
    An empty table gives an empty dataset.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteLevelEncoder(tokenizer)
        shard, start = TaskContext.get().partitionId(), 0
        for block in blocks(batches, "text"):
            ids, counts = encoder.encode(text_column(block, "text"))
            ends = np.cumsum(counts)
            ids = np.insert(ids, ends, end_id)
            counts = counts + 1
            ends = np.cumsum(counts)
            yield pa.record_batch({
                "doc_id": block.column("doc_id"),
                "shard": pa.array(np.full(len(counts), shard, np.int32)),
                "shard_start": pa.array(start + ends - counts),
                "n_tokens": pa.array(counts),
                "tokens": pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)),
                                                   pa.array(ids.astype(np.int32))),
            })
            start += int(ends[-1])

    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column_name).alias("text"))
    # The hash lets rows that share an id fall into several shards.
    order = ["doc_id", F.xxhash64("text")]
    rows.repartitionByRange(*order).sortWithinPartitions(*order) \
        .mapInArrow(encode, _SCHEMA).write.options(**_LAYOUT).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The dataset with `start`: how many ids stand before a document in the whole dataset.

    Starts come from one number per shard, so reading them decodes no ids.
    """
    rows = spark.read.schema(_SCHEMA).parquet(path)
    # One row per file.
    shards = rows.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(bases), "shard").select(
        "doc_id", (F.col("base") + F.col("shard_start")).alias("start"), "n_tokens", "tokens", "shard", "shard_start")


def id_checksums(rows: DataFrame, tokens: str = "tokens") -> DataFrame:
    """`rows` with that column replaced by `ids_crc32`, over the ids as little-endian unsigned 32-bit integers."""
    kept = [f for f in rows.schema.fields if f.name != tokens]

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(tokens)
            data = memoryview(np.ascontiguousarray(lists.flatten().to_numpy(), "<u4")).cast("B")
            ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy())) * 4
            crc = [zlib.crc32(data[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.record_batch([*(batch.column(f.name) for f in kept), pa.array(crc, pa.int64())],
                                  names=[*(f.name for f in kept), "ids_crc32"])

    schema = rows.select(*(f.name for f in kept)).schema.add("ids_crc32", "long")
    return rows.mapInArrow(checksum, schema)
