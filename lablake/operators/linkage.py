"""Linking patient records across providers into clusters of the same person.

Records are linked through shared demographic signatures.  The graph is kept
bipartite (record -- signature), so a signature shared by many records adds
one edge per record instead of all pairs.  Clusters are its connected
components, found by iterative min-label propagation: each round every
signature takes the smallest label of its records and every record the
smallest label of its signatures, then the label of its label (pointer
jumping), so long chains settle in about log(length) rounds.  Each round is
two partial aggregations and two joins; lineage is cut with a reliable
checkpoint every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIGNATURE = ["ic_sexo", "aa_nascimento", "cd_municipio", "cd_cepreduzido"]


def _usable(c: F.Column) -> F.Column:
    return c.isNotNull() & ~c.isin("", "HIDDEN")


def linkable(c_sex, c_year, c_city, c_post) -> F.Column:
    """Rows with a definite sex, a four-digit birth year and a known city and postcode."""
    year_ok = F.coalesce(c_year.rlike(r"^[0-9]{4}\z"), F.lit(False))
    return c_sex.isin("F", "M") & year_ok & _usable(c_city) & _usable(c_post)


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Component label (smallest node label) per node.

    edges: (node, sig); nodes: (node).  Labels are strings compared by code
    point.  Rounds repeat until no label changes; labels only decrease and
    stay labels of the same component, so this ends with each component's
    smallest label.
    """
    edges = edges.checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    while True:
        by_sig = edges.join(labels, "node").groupBy("sig").agg(F.min("label").alias("sig_label"))
        by_node = edges.join(by_sig, "sig").groupBy("node").agg(F.min("sig_label").alias("best"))
        stepped = (labels.join(by_node, "node", "left")
                   .select("node", F.least("label", F.coalesce("best", "label")).alias("label"),
                           F.coalesce(F.col("best") < F.col("label"), F.lit(False)).alias("changed")))
        # Pointer jumping: a node also takes the label of its label (a node of
        # the same component), so long chains settle in about log(length) rounds.
        hop = stepped.select(F.col("node").alias("hop_node"), F.col("label").alias("hop_label"))
        updated = (stepped.join(hop, stepped["label"] == hop["hop_node"], "left")
                   .select("node", F.least("label", F.coalesce("hop_label", "label")).alias("label"),
                           (F.col("changed") | F.coalesce(F.col("hop_label") < F.col("label"), F.lit(False)))
                           .alias("changed"))
                   .checkpoint())
        labels = updated.select("node", "label")
        if updated.where("changed").limit(1).count() == 0:
            break
    return labels


def link_patients(hot_patients: DataFrame) -> DataFrame:
    """Cluster id (smallest member label) and cluster size for every accepted patient."""
    keyed = hot_patients.withColumn("node", F.concat(F.col("id_entidade"), F.lit("|"), F.col("id_paciente")))
    nodes = keyed.select("node", "id_entidade", "id_paciente").distinct()
    ok = linkable(F.col("ic_sexo"), F.col("aa_nascimento"), F.col("cd_municipio"), F.col("cd_cepreduzido"))
    edges = keyed.where(ok).select("node", F.struct(*SIGNATURE).alias("sig")).distinct()
    labels = connected_components(edges, nodes.select("node"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (nodes.join(labels, "node").join(sizes, "label")
            .select("id_entidade", "id_paciente", F.col("label").alias("cluster_id"), "cluster_size"))
