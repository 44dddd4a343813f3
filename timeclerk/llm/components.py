"""Connected components of a link table, by joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeclerk.llm.storage import staged


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in `links` (a, b; both long): node, component (its smallest node).

    Every round, a node takes the smallest label among its neighbours and then the label
    of that label's node, so labels travel twice as far each time.  A node with many links
    is counted down before the shuffle, and each round is written out, which cuts lineage.
    """
    both = staged(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = staged(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("component")), "components")
    while True:
        known = labels.withColumnRenamed("node", "b").withColumnRenamed("component", "near")
        nearest = both.join(known, "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        moved = labels.join(nearest, "node").select("node", F.least("component", "near").alias("next"), F.col("component").alias("old"))
        beyond = labels.select(F.col("node").alias("next"), F.col("component").alias("beyond"))
        following = staged(moved.join(beyond, "next").select("node", F.least("next", "beyond").alias("component"), "old"), "components")
        labels = following.select("node", "component")
        if following.where("component < old").isEmpty():
            return labels
