"""Joins and connected components that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lablake.session import shared_root

# A key whose rows are more than this share of all is spread over several
# tasks; there are fewer than 1 / share of them, however large the tables.
HOT_SHARE = 0.001


def join_counted(rows: DataFrame, table: DataFrame, key: str, n: str) -> DataFrame:
    """`rows`, which should be distinct, joined with `table`, whose keys are unique and whose `n` counts their rows.

    Rows of a hot key are dealt by hash to copies of its table row, so they
    never meet in one task.  `table` is read several times: pass a stored one.
    """
    most = max(1000, (table.agg(F.sum(n)).first()[0] or 0) * HOT_SHARE)
    copies = F.ceil(F.col(n) / most).cast("int")
    hot = table.where(F.col(n) > most).select(key, copies.alias("_copies"))
    salted = rows.join(F.broadcast(hot), key, "left") \
        .withColumn("_salt", F.coalesce(F.pmod(F.xxhash64(*rows.columns), F.col("_copies")), F.lit(0)).cast("int")).drop("_copies")
    copied = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), copies - 1)))
    return salted.join(copied, [key, "_salt"]).drop("_salt")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for each node of `links` (a, b): root is the smallest node that it is connected to.

    Each round links all neighbours of a node to the smallest of them, first
    the larger ones and then the smaller ones, which leaves a star around each
    root after a few rounds, however long the chains.
    """
    shared_root(links.sparkSession)
    ordered = lambda frame: frame.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .where(F.col("a") != F.col("b")).distinct()
    digest = lambda frame: tuple(frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    links = ordered(links).checkpoint()
    state = digest(links)
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"), F.count("*").alias("n")).checkpoint()
        links = ordered(join_counted(both.where(F.col("b") > F.col("a")), least, "a", "n")
                        .select(F.col("b").alias("a"), F.col("least").alias("b")))
        links = links.checkpoint()
        least = links.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("n")).checkpoint()
        smaller = join_counted(links, least, "a", "n").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = ordered(smaller.union(least.select("a", "least"))).checkpoint()
        before, state = state, digest(links)
        if state == before:
            roots = links.select("b").distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")) \
                .union(roots.select("b", "b"))
