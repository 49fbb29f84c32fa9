"""Keep the saved artist graph up to date while new artist tags are delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlab.operators import graph as G
from clusterlab.sources.versions import read_latest, write_next


def save_tagged_graph(tags: DataFrame, pairs: DataFrame, out_dir: str) -> DataFrame:
    """Build the graph from (artist_id, term) tags and similar pairs, and save it with its tags.

    The tables ``graph`` and ``tags`` in ``out_dir`` are what :func:`deliver_tags` goes on from.
    """
    tags = write_next(tags.select("artist_id", "term").distinct(), f"{out_dir}/tags")
    edges = G.commonality_edges(G.edges_with_terms(G.distinct_pairs(pairs), G.artist_term_sets(tags)))
    return write_next(edges, f"{out_dir}/graph")


def touched_pairs(pairs: DataFrame, artists: DataFrame) -> DataFrame:
    """Distinct pairs with at least one end among ``artists``."""
    listing = artists.select("artist_id", F.lit(True).alias("_listing"))
    listed = artists.select(F.col("artist_id").alias("similar_id"), F.lit(True).alias("_listed"))
    return (G.distinct_pairs(pairs).join(listing, "artist_id", "left").join(listed, "similar_id", "left")
            .where("_listing OR _listed").select("artist_id", "similar_id"))


def deliver_tags(spark: SparkSession, delivered: DataFrame, pairs: DataFrame, out_dir: str) -> DataFrame:
    """Bring the graph in ``out_dir`` up to date with delivered (artist_id, term) tags.

    Only edges of artists that get a tag they didn't have are weighed again; all others are
    carried over. Returns the edges that are new or stronger: ``src``, ``dst``, ``previous``
    (null if new) and ``commonality``. Tags delivered again change nothing and return no rows.
    Both tables get a new version, the tags last, so that a delivery that stopped midway is
    applied in full when it is repeated. If it stopped after the graph was written, the repeated
    one returns no rows; the report of the first is the newest but one version of ``changed``.
    """
    tags, graph = read_latest(spark, f"{out_dir}/tags"), read_latest(spark, f"{out_dir}/graph")
    new = write_next(delivered.select("artist_id", "term").distinct().join(tags, ["artist_id", "term"], "left_anti"), f"{out_dir}/delivered")
    if new.isEmpty():
        return graph.select("src", "dst", F.col("commonality").alias("previous"), "commonality").where(F.lit(False))
    both = tags.unionByName(new)
    touched = touched_pairs(pairs, new.select("artist_id").distinct())
    ends = touched.select("artist_id").union(touched.select("similar_id")).distinct()
    weighed = G.commonality_edges(G.edges_with_terms(touched, G.artist_term_sets(both.join(ends, "artist_id", "left_semi"))))
    before = graph.select("src", "dst", F.col("commonality").alias("previous"))
    changed = write_next(weighed.join(before, ["src", "dst"], "left").where("previous IS NULL OR previous <> commonality")
                         .select("src", "dst", "previous", "commonality"), f"{out_dir}/changed")
    write_next(graph.join(changed, ["src", "dst"], "left_anti").unionByName(changed.drop("previous")), f"{out_dir}/graph")
    write_next(both, f"{out_dir}/tags")
    return changed
