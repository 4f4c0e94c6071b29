"""Connected components of a link table, by union-find in whole-table steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.storage import staged


def component_labels(links: DataFrame, a: str, b: str) -> DataFrame:
    """(vertex, component) for every vertex on a link; component is the smallest vertex reachable.

    Each round unites every vertex with its smallest neighbour (and that one's
    own choice), then replaces the links by links between the united sets. The
    number of sets with links at least halves per round, so it ends after a
    logarithmic number of rounds, when no link is left. Links to one hub are
    counted down before the shuffle, and all tables stay in shared storage.
    """
    links = staged(links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
                   .where(F.col("a") < F.col("b")).distinct(), "links")
    labels = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        chosen = staged(both.groupBy("a").agg(F.min("b").alias("low"))
                        .select(F.col("a").alias("vertex"), F.least("a", "low").alias("parent")), "parents")
        above = chosen.select(F.col("vertex").alias("parent"), F.col("parent").alias("grandparent"))
        united = staged(chosen.join(above, "parent").select("vertex", F.col("grandparent").alias("set")), "united")
        for end in ("a", "b"):
            links = (links.join(united.withColumnRenamed("vertex", end), end)
                     .drop(end).withColumnRenamed("set", end))
        links = staged(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                       .where(F.col("a") < F.col("b")).distinct(), "links")
        if labels is None:
            labels = united.withColumnRenamed("set", "component")
        else:
            labels = (labels.join(united.select(F.col("vertex").alias("component"), "set"), "component", "left")
                      .select("vertex", F.coalesce("set", "component").alias("component")))
    if labels is None:
        return links.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    return staged(labels, "components")
