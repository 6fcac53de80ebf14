"""The operators applied to the tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lablake.llm import (
    byte_bpe,
    chat_format,
    conversation_repair,
    exact_topk,
    near_copies,
    packing,
    phrases,
    quality,
    repeated_passages,
    repeated_strings,
    token_counts,
    token_files,
    vector_search,
    vectors,
)
from lablake.llm.tokenizer_files import tokenizer_file
from lablake.session import shared_root, work_dir
from lablake.sources.tables import read_table

CONTEXT_TOKENS = 4096
# Documents with a lower score are rejected.
LEAST_QUALITY = 0.3


def token_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids and read them back: place, number and checksum per document."""
    path = work_dir(spark, "tokens")
    token_files.write_tokens(read_table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    rows = token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", "tokens")
    return token_files.id_checksums(rows)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"),
                                     CONTEXT_TOKENS)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations as training text; digests of the turns and of the loss text that are read back."""
    formatted = chat_format.format_conversations(turns).select(
        "conv_id", chat_format.training_text(F.col("segments")).alias("text"),
        chat_format.loss_text(F.col("segments")).alias("loss"))
    read = formatted.select("*", chat_format.read_turns(F.col("text")).alias("turns"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("text").cast("long").alias("formatted_chars"))


def packed(documents: DataFrame) -> DataFrame:
    """Pack documents into sequences; where each piece lies, and a checksum of its ids."""
    shared_root(documents.sparkSession)
    pieces = packing.token_pieces(documents, tokenizer_file("word_bpe_49k.json"), end_id=1,
                                  capacity=CONTEXT_TOKENS, with_ids=False).checkpoint()
    return packing.pack(pieces, CONTEXT_TOKENS)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into as few sequences as possible."""
    return packed(read_table(spark, folder, "documents"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents; digests of the ids and of the decoded bytes."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    return byte_bpe.round_trip_digests(byte_bpe.encode_documents(read_table(spark, folder, "documents"), ranks), ranks)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every 20th embedding, about the 20 others with the largest inner product."""
    rows = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return vector_search.nearest(rows, rows.where(F.col("id") % 20 == 0), k=20)


def largest_integer_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th embedding, the 5 others with the largest product of components in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    rows = read_table(spark, folder, "embeddings").where(vectors.finite(F.col("embedding"))) \
        .select(F.col("vec_id").alias("id"), steps.alias("vector"))
    return exact_topk.largest_products(rows, rows.where(F.col("id") % 50 == 0), k=5)


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id among its exact and near copies."""
    return near_copies.near_copy_classes(read_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that a document with a smaller id has too."""
    return repeated_passages.without_repeated_passages(read_table(spark, folder, "documents")).select("doc_id", "text", "removed")


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once all repeated strings of 400 bytes are removed: sizes, a digest and the text.

    A character that was cut apart is replaced in the text; the digest is of the exact bytes.
    """
    found = repeated_strings.without_repeated_strings(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["length"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, folder, "documents").select("lang", "text"))


def repair_digests(turns: DataFrame) -> DataFrame:
    """Repair conversations: their faults, the cheapest edits and a digest of the repaired text."""
    return conversation_repair.repair_conversations(turns).withColumn("repaired_sha256", F.sha2("repaired", 256)).drop("repaired")


def _held_out() -> Column:
    """A fixed fifth of the documents, whose labels are only for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; labels of held-out documents are never learnt from."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    voters = quality.learn(documents, read_table(spark, folder, "labels").where(~_held_out()))
    return quality.scored(documents, voters).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))
