"""Connected components of a link table, on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portpulse.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every end of a link ``(a, b)``: the smallest
    node reachable from it.

    Each pass gives a node the smallest label among its neighbours and then
    that label's own label, so label chains shorten by half; the loop ends when
    a pass changes nothing. Labels are aggregated before they are shuffled, so
    a node with very many links costs one row per task. No links, no rows.
    """
    both = stored(
        links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links"
    )
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component")), "labels")
    while True:
        near = (
            both.join(labels, F.col("b") == F.col("node"))
            .groupBy("a").agg(F.min("component").alias("near"))
        )
        nearer = labels.join(near, F.col("node") == F.col("a"), "left").select(
            "node", F.col("component").alias("was"), F.least("component", "near").alias("label"),
        )
        up = labels.select(F.col("node").alias("up"), F.col("component").alias("above"))
        step = stored(
            nearer.join(up, F.col("label") == F.col("up"), "left")
            .select("node", "was", F.least("label", "above").alias("component")),
            "labels",
        )
        labels = step.select("node", "component")
        if step.where("was <> component").isEmpty():
            return labels
