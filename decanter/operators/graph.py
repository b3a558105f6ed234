"""Connected components of a graph held as an edge table.

Used for the word co-occurrence graph: two words are linked when they occur
in the same category name. Linking each word only to the next word of the
same name connects exactly the same words as linking every pair, without
emitting all pairs of a long name.

Components are found by minimum-label propagation with pointer jumping:
every round each node takes the lowest label among itself and its
neighbours, then the label of its label. The loop ends when a round changes
no label. A settled component gives all of its nodes the same label, so the
join on labels spreads each label over :data:`LABEL_SALTS` keys. Every
round's labels (one row per node) are saved with ``checkpoint()`` under the
session's checkpoint folder, so the plan of a round never grows with the
number of rounds and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.session import checkpoint_root

# Join keys per label, so that the label of a very large component is dealt
# to this many tasks.
LABEL_SALTS = 16


def undirected_edges(pairs: DataFrame, a: str = "first", b: str = "second") -> DataFrame:
    """Distinct (src, dst) in both directions, self-links removed."""
    one = pairs.select(F.col(a).alias("src"), F.col(b).alias("dst"))
    both = one.unionByName(one.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.where(F.col("src") != F.col("dst")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component): the lowest node reachable from each node.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst`` in
    both directions.
    """
    checkpoint_root(nodes.sparkSession)
    edges = edges.select("src", "dst").checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).distinct().checkpoint()
    while True:
        labels = _round(labels, edges).checkpoint()
        if labels.where("changed").limit(1).count() == 0:
            return labels.select("node", F.col("label").alias("component"))


def _round(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """One propagation and one jump; ``changed`` tells whether the node's label fell."""
    offers = edges.join(labels, edges.src == labels.node).select(
        F.col("dst").alias("node"), "label", F.lit(None).cast(labels.schema["label"].dataType).alias("before")
    )
    spread = (
        labels.select("node", "label", F.col("label").alias("before"))
        .unionByName(offers)
        .groupBy("node")
        .agg(F.min("label").alias("label"), F.max("before").alias("before"))
    )
    used = spread.groupBy("label").agg(F.count(F.lit(1)).alias("n")).select(F.col("label").alias("used"))
    jumps = (
        spread.where(F.col("label") < F.col("node"))
        .join(used, F.col("node") == F.col("used"), "left_semi")
        .select(
            F.col("node").alias("via"),
            F.col("label").alias("lower"),
            F.explode(F.sequence(F.lit(0), F.lit(LABEL_SALTS - 1))).alias("slot"),
        )
    )
    salted = spread.withColumn("salt", F.pmod(F.hash("node"), F.lit(LABEL_SALTS)))
    label = F.coalesce("lower", "label")
    return salted.join(jumps, (F.col("label") == F.col("via")) & (F.col("salt") == F.col("slot")), "left").select(
        "node", label.alias("label"), (label != F.col("before")).alias("changed")
    )
