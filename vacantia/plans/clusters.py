"""Owner identity clusters: owner rows that probably describe one person.

Nodes are distinct owner rows with a parseable birth date and non-empty
names. Two nodes are joined when their birth dates are equal, one surname
contains the other and one given-name text contains the other (wildcard
characters taken literally). Clusters are the connected components.

The work is organised so that no group's pairs are all formed:

1. nodes with the same (birth date, surname, given names) are trivially
   joined, so they collapse into one name class first;
2. edges between classes come from a blocked join: a class whose surname is
   at least three characters probes with its first trigram, every class is
   indexed under those distinct trigrams of its surname, and the empty key
   (which the shorter surnames probe), that some class of its birth date
   probes; the containment test then runs on the candidates of one (birth
   date, key) block only;
3. components are found by min-label propagation over the class graph
   with pointer jumping, a few joins and aggregations per round, with the
   labels checkpointed each round so lineage stays short and a lost
   executor only repeats one round. Only classes with an edge take part;
   most have none and are clusters by themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.functions.dates import parse_dmy
from vacantia.functions.names import distinct_grams, normalise
from vacantia.operators.joins import looked_up_keys
from vacantia.session import materialize

NODE_COLUMNS = ("id_dnupro", "dnulp", "dnomlp", "dprnlp", "jdatnss")


def identity_nodes(owners: DataFrame) -> DataFrame:
    """Distinct owner rows usable as nodes, with their class key and label."""
    nodes = owners.where(F.col("id_dnupro").isNotNull()).select(*NODE_COLUMNS).distinct()
    return nodes.select(
        *NODE_COLUMNS,
        F.struct(
            parse_dmy("jdatnss").alias("b"), normalise("dnomlp").alias("sn"), normalise("dprnlp").alias("gn")
        ).alias("cls"),
        F.concat(F.col("id_dnupro"), F.lit("/"), F.col("dnulp")).alias("label"),
    ).where(F.col("cls.b").isNotNull() & (F.col("cls.sn") != "") & (F.col("cls.gn") != ""))


def class_edges(classes: DataFrame) -> DataFrame:
    """Undirected edges (a, b) between name classes that are alike."""
    probe_key = F.when(F.char_length("cls.sn") >= 3, F.substring("cls.sn", 1, 3)).otherwise(F.lit(""))
    probes = classes.select(F.col("cls").alias("a"), probe_key.alias("_pk"))
    index = looked_up_keys(
        classes.select(F.col("cls").alias("c")), F.col("c.b"), F.array_union(distinct_grams("c.sn"), F.array(F.lit(""))),
        probes.select(F.col("a.b").alias("_group"), F.col("_pk").alias("_probe")))
    cond = (F.col("a.b") == F.col("c.b")) & (F.col("_pk") == F.col("_key"))
    pairs = probes.join(index, cond).where(
        (F.col("a") != F.col("c"))
        & F.contains(F.col("c.sn"), F.col("a.sn"))
        & (F.contains(F.col("c.gn"), F.col("a.gn")) | F.contains(F.col("a.gn"), F.col("c.gn")))
    )
    directed = pairs.select("a", F.col("c").alias("b"))
    return directed.unionByName(directed.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def propagate_min_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Give every vertex the least label of its connected component.

    ``labels`` has (cls, label) where each label is a struct whose last field
    ``cls`` names the vertex it came from; ``edges`` has undirected (a, b).
    Each round offers every vertex its neighbours' labels and keeps the
    least, then lets every vertex take the label of the vertex its label
    came from (pointer jumping), so long chains settle in a number of rounds
    that grows with the logarithm of their length. It stops when a round
    changes nothing; labels only ever move within a component.
    """
    current = materialize(labels)
    while True:
        own = current.select("cls", "label", F.col("label").alias("_old"))
        offered = edges.join(current.withColumnRenamed("cls", "b"), "b").select(F.col("a").alias("cls"), "label", F.lit(None).alias("_old"))
        hooked = own.unionByName(offered).groupBy("cls").agg(F.min("label").alias("label"), F.max("_old").alias("_old"))
        jumped = hooked.join(
            hooked.select(F.col("cls").alias("_src"), F.col("label").alias("_src_label")),
            F.col("label.cls") == F.col("_src"), "left",
        ).select("cls", F.least("label", F.coalesce("_src_label", "label")).alias("label"), "_old")
        found = materialize(jumped)
        current = found.select("cls", "label")
        if found.where(F.col("label") < F.col("_old")).isEmpty():
            return current


def component_roots(edges: DataFrame) -> DataFrame:
    """Every vertex (cls) of the undirected ``edges`` (a, b) with the least vertex of its component (root)."""
    ends = edges.select(F.col("a").alias("cls")).distinct()
    return propagate_min_labels(ends.select("cls", F.struct("cls").alias("label")), edges).select(
        "cls", F.col("label.cls").alias("root"))


def owner_identity_clusters(owners: DataFrame) -> DataFrame:
    """One row per node with its cluster id, cluster size and account count."""
    nodes = identity_nodes(owners)
    roots = component_roots(materialize(class_edges(nodes.select("cls").distinct())))
    # Clusters are told apart by their least class, as two may have equal least row labels.
    clustered = nodes.join(roots, "cls", "left").select(*NODE_COLUMNS, "label", F.coalesce("root", "cls").alias("_component"))
    sizes = clustered.groupBy("_component").agg(
        F.min("label").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size"), F.count_distinct("id_dnupro").alias("accounts")
    )
    return clustered.join(sizes, "_component").select(*NODE_COLUMNS, "cluster_id", "cluster_size", "accounts")
