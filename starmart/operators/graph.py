"""Connected components of an undirected graph given as an edge DataFrame.

A distributed union-find: every node carries a label, at first itself.  Each
round a node takes the smallest label among its own and its neighbours', then
the label of that label (pointer jumping, which roughly halves the remaining
distance along a chain).  Rounds repeat until no label changes, so chains of
any length resolve, in about log2(length) rounds.  Each round's labels are
checkpointed to cut the lineage; neighbours are reduced map-side, so a node
with very many edges does not gather them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """One row per node: ``node`` and ``component`` (the smallest node id in
    its component).  Edges with a NULL end are ignored; no edges give no rows."""
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).dropna()
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = both.checkpoint(eager=True)
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")) \
        .select("node", F.least("node", "b").alias("label")).checkpoint(eager=True)
    while True:
        nearby = both.join(labels.select(F.col("node").alias("b"), F.col("label").alias("nl")), "b") \
            .groupBy("a").agg(F.min("nl").alias("nl"))
        step = labels.join(nearby, labels.node == nearby.a) \
            .select("node", F.col("label").alias("old"), F.least("label", "nl").alias("label"))
        jumps = labels.select(F.col("node").alias("via"), F.col("label").alias("far"))
        new = step.join(jumps, step.label == jumps.via) \
            .select("node", F.least("label", "far").alias("label"), (F.least("label", "far") != F.col("old")).alias("moved")) \
            .checkpoint(eager=True)
        labels = new.select("node", "label")
        if not new.filter("moved").limit(1).count():
            return labels.withColumnRenamed("label", "component")
