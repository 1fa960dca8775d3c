"""Connected components of an edge list, by iterative label propagation."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.config import reliable_checkpoint


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         checkpoint_every: int = 3) -> DataFrame:
    """``(node, component)`` where ``component`` is the smallest node id in
    the node's connected component, for every node with an edge.

    Each round every node takes the smallest label among itself and its
    neighbours, then jumps to its label's label (pointer jumping), which
    shortens long chains.  Rounds repeat until no label changes.  All work
    is joins and aggregations over the edge and label tables; the lineage
    is cut with a reliable checkpoint every few rounds so a lost executor
    recomputes at most those rounds.
    """
    both = (edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
            .unionByName(edges.select(F.col(dst).alias("a"), F.col(src).alias("b")))
            .where(F.col("a") != F.col("b"))
            .distinct())
    both = reliable_checkpoint(both)
    labels = (both.select(F.col("a").alias("node"))
              .distinct()
              .select("node", F.col("node").alias("label")))
    labels = reliable_checkpoint(labels)
    for round_no in count(1):
        neighbour_min = (both.join(labels.withColumnRenamed("node", "b"), "b")
                         .groupBy("a").agg(F.min("label").alias("nb")))
        stepped = (labels.join(neighbour_min.withColumnRenamed("a", "node"), "node", "left")
                   .select("node", F.least("label", F.coalesce("nb", "label")).alias("label")))
        jumped = (stepped.alias("s")
                  .join(stepped.select(F.col("node").alias("l2"), F.col("label").alias("label2")),
                        F.col("s.label") == F.col("l2"), "left")
                  .select("node", F.least("label", F.coalesce("label2", "label")).alias("label")))
        jumped = reliable_checkpoint(jumped) if round_no % checkpoint_every == 0 else jumped.cache()
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "node")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels.unpersist()
        labels = jumped
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("component"))
