"""Connected components of a graph that only exists as distributed edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import checkpoint_root


def components(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from each node of ``edges`` (a, b), as (id, component).

    Each round a node takes the smallest label among its neighbours, then the label of
    that label, so long chains shorten quickly.  Rounds are checkpointed to the shared
    folder.  Repeated edges and loops do no harm; no edges give no rows.
    """
    checkpoint_root(edges.sparkSession)
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("id"), F.least("a", "least").alias("component")
    )
    while True:
        labels = labels.checkpoint()
        near = (
            both.join(labels.withColumnRenamed("id", "b"), "b")
            .groupBy("a")
            .agg(F.min("component").alias("least"))
            .withColumnRenamed("a", "id")
        )
        taken = labels.join(near, "id").select("id", "component", F.least("component", "least").alias("least"))
        # A label is itself a node; follow it one step.
        ahead = labels.select(F.col("id").alias("least"), F.col("component").alias("next"))
        stepped = taken.join(ahead, "least").select("id", "component", F.least("least", "next").alias("fresh"))
        stepped = stepped.checkpoint()
        if stepped.where("fresh < component").isEmpty():
            return labels
        labels = stepped.select("id", F.col("fresh").alias("component"))
