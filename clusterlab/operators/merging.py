"""Agglomerative merging over links: the strongest links join single items into ever larger groups.

Taking links from the strongest to the weakest and keeping those that join two groups is a
sequence of one step per link. The same links are found by letting all groups choose at once:
the first link of a group, in that order, always joins it to another one. Each round at least
halves the number of groups that still have links, so a few rounds of joins are enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlab.operators.hot_keys import spread_join
from clusterlab.session import reliable_checkpoint


def _first_members(chosen: DataFrame) -> DataFrame:
    """For (group, target) rows, one for each group, the group at the end of its chain of targets.

    A chain ends at two groups that chose each other, of which the smaller one stands for all.
    Each round follows twice as many targets as the one before.
    """
    ends = reliable_checkpoint(chosen.select("group", "target", F.lit(True).alias("moved")))
    while not ends.where("moved").isEmpty():
        onward = ends.select(F.col("group").alias("target"), F.col("target").alias("next"))
        new = F.when(F.col("next") == F.col("group"), F.least("group", "target")).otherwise(F.col("next"))
        ends = reliable_checkpoint(spread_join(ends, onward, "target", "group")
                                   .select("group", new.alias("target"), (new != F.col("target")).alias("moved")))
    return ends.select("group", F.col("target").alias("into"))


def _renamed(between: DataFrame, end: str, into: DataFrame) -> DataFrame:
    """Links whose groups at one end are replaced by those they merged into."""
    return spread_join(between, into.withColumnRenamed("group", end), end, "link").drop(end).withColumnRenamed("into", end)


def merging_links(links: DataFrame) -> DataFrame:
    """The links that merge two groups when all are taken by weight, the greatest first.

    ``links`` has one row (a, b, weight) per pair, with a < b; equal weights count in the order of
    a, then b. Returns those rows of it that merge. Links within a group are dropped after each
    round, and of several links between two groups only the first is kept.
    """
    link = F.struct((-F.col("weight")).alias("order"), "a", "b")
    between = reliable_checkpoint(links.where("a <> b").select(F.col("a").alias("one"), F.col("b").alias("other"), link.alias("link")))
    merged = None
    while not between.isEmpty():
        ends = between.unionByName(between.select(F.col("other").alias("one"), F.col("one").alias("other"), "link"))
        chosen = reliable_checkpoint(ends.groupBy(F.col("one").alias("group")).agg(F.min(F.struct("link", "other")).alias("first"))
                                     .select("group", F.col("first.other").alias("target"), "first.link"))
        taken = chosen.select("link").distinct()
        merged = taken if merged is None else merged.unionByName(taken)
        into = _first_members(chosen)
        half = reliable_checkpoint(_renamed(between, "one", into))
        between = reliable_checkpoint(_renamed(half, "other", into).where("one <> other")
                                      .groupBy(F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other"))
                                      .agg(F.min("link").alias("link")))
    if merged is None:
        return links.limit(0).select("a", "b", "weight")
    return merged.select("link.a", "link.b", (-F.col("link.order")).alias("weight"))
