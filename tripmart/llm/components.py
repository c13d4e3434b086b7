"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.frames import checkpointed


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node of a link table, root being the smallest node it is linked to by any path.

    ``links`` has the columns ``left`` and ``right`` of one orderable type. Each
    round points every node's neighbours at the smallest node among them, first
    the larger neighbours, then the smaller ones; the rounds needed grow with
    the logarithm of the longest path. Rounds are checkpointed. The hub of a
    large component is only ever a join key, which adaptive execution splits.
    """
    edges = checkpointed(links.where("left != right").select(F.greatest("left", "right").alias("node"), F.least("left", "right").alias("root")))
    state = None
    while True:
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = both.join(lowest, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(lowest, "node").where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = checkpointed(smaller.union(lowest).distinct())
        reached = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if reached == state:
            return edges
        state = reached
