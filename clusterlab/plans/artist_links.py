"""Jobs over the similarity list as a web of links: suggestions, importance and merging of artists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clusterlab.operators import cleaning as CL
from clusterlab.operators.hot_keys import deal, hot_keys, spread_join
from clusterlab.operators.merging import merging_links
from clusterlab.plans.artists import DISTINCT_SIMILAR_PAIRS_SQL, distinct_similar_pairs, saved_graph
from clusterlab.session import persisted, reliable_checkpoint

SUGGESTIONS = 10
ROUNDS = 20
DAMPING = 0.85


def suggestions(pairs: DataFrame, most: int = SUGGESTIONS) -> DataFrame:
    """For each artist, whom the artists it lists also list, by how many of them do.

    ``pairs`` are distinct (artist_id, similar_id) without self-pairs, and are read several times.
    An artist's paths of two steps meet its own list in one partition, where they are counted, so
    only its best suggestions go further. An artist that a large share lists, or that lists a large
    share, has its paths made and counted by several tasks.
    """
    listed = pairs.select("artist_id", F.col("similar_id").alias("through"))
    further = pairs.select(F.col("artist_id").alias("through"), F.col("similar_id").alias("suggested_id"))
    paths = spread_join(listed, further, "through", "artist_id", "suggested_id").where("artist_id <> suggested_id")
    known = pairs.select("artist_id", F.col("similar_id").alias("suggested_id"), F.lit(True).alias("known"))
    found = paths.select("artist_id", "suggested_id", F.lit(False).alias("known")).unionByName(known)
    partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = deal(found, hot_keys(pairs, "artist_id"), "artist_id", "suggested_id").repartition(partitions, "artist_id", "_part")
    # Sorting takes less memory here than a hash table of nearly as many pairs as there are paths.
    pair = Window.partitionBy("artist_id", "_part", "suggested_id").orderBy(F.desc("known"))
    whole = pair.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    new = (placed.withColumns({"shared": F.count(F.lit(1)).over(whole), "_number": F.row_number().over(pair)})
           .where("_number = 1 AND NOT known").select("artist_id", "suggested_id", "shared"))
    best = Window.partitionBy("artist_id").orderBy(F.desc("shared"), "suggested_id")
    return (new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
            .select("artist_id", "rank", "suggested_id", "shared"))


def suggest_similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten artists that each artist doesn't list yet but whom its similar artists list."""
    return suggestions(reliable_checkpoint(CL.drop_self_pairs(distinct_similar_pairs(spark, data_dir))))


SUGGEST_SIMILAR_ARTISTS_SQL = f"""
WITH p AS MATERIALIZED (SELECT * FROM ({DISTINCT_SIMILAR_PAIRS_SQL}) WHERE artist_id <> similar_id),
c AS (SELECT a.artist_id, b.similar_id AS suggested_id, count(*) AS shared
      FROM p a JOIN p b ON b.artist_id = a.similar_id WHERE b.similar_id <> a.artist_id GROUP BY ALL)
SELECT artist_id, CAST(rank AS INTEGER) AS rank, suggested_id, shared FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY shared DESC, suggested_id) AS rank
  FROM c ANTI JOIN p ON p.artist_id = c.artist_id AND p.similar_id = c.suggested_id) WHERE rank <= {SUGGESTIONS}
"""


def pagerank(pairs: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING) -> DataFrame:
    """PageRank over distinct (artist_id, similar_id) pairs: ``artist_id``, ``links_in``, ``pagerank``.

    The links are partitioned by their source once and stay in place; in each round only the
    artists' values move. Artists that list a large share of all others have their links dealt
    into parts. The value held by artists that list nobody is shared out evenly.
    """
    ends = pairs.select(F.col("artist_id").alias("id")).unionByName(pairs.select(F.col("similar_id").alias("id"))).distinct()
    links = CL.drop_self_pairs(pairs).select(F.col("artist_id").alias("id"), F.col("similar_id").alias("target"))
    out = links.groupBy("id").agg(F.count(F.lit(1)).alias("links_out"))
    into = links.groupBy(F.col("target").alias("id")).agg(F.count(F.lit(1)).alias("links_in"))
    hot = reliable_checkpoint(hot_keys(links, "id"))
    parts = F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1).alias("parts")
    vertices = reliable_checkpoint(ends.join(out, "id", "left").join(into, "id", "left").join(F.broadcast(hot), "id", "left")
                                   .fillna(0, ["links_out", "links_in"]).select("id", "links_out", "links_in", parts))
    total = vertices.count()
    partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = persisted(deal(links, hot, "id", "target").repartition(partitions, "id", "_part"))
    try:
        values = vertices.withColumn("value", F.lit(1.0) / F.lit(total or 1))
        for _ in range(rounds if total else 0):
            lost = values.where("links_out = 0").agg(F.sum("value")).first()[0] or 0.0
            given = values.where("links_out > 0").select("id", F.explode("parts").alias("_part"), (F.col("value") / F.col("links_out")).alias("share"))
            got = placed.join(given, ["id", "_part"]).groupBy(F.col("target").alias("id")).agg(F.sum("share").alias("got"))
            base = (1 - damping) / total + damping * lost / total
            values = reliable_checkpoint(vertices.join(got, "id", "left").withColumn(
                "value", F.lit(base) + F.lit(damping) * F.coalesce("got", F.lit(0.0))).drop("got"))
        return values.select(F.col("id").alias("artist_id"), "links_in", F.col("value").alias("pagerank"))
    finally:
        placed.unpersist()


def artist_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every artist in the similarity list, after 20 rounds."""
    return pagerank(reliable_checkpoint(distinct_similar_pairs(spark, data_dir)))


def _pagerank_sql() -> str:
    rounds = [f"""r{i} AS MATERIALIZED (
  SELECT v.id, (0.15 + 0.85 * (SELECT coalesce(sum(value), 0) FROM r{i - 1} JOIN v USING (id) WHERE links_out = 0)) / (SELECT count(*) FROM v)
         + 0.85 * coalesce(g.got, 0) AS value
  FROM v LEFT JOIN (SELECT l.similar_id AS id, sum(r.value / s.links_out) AS got FROM l JOIN r{i - 1} r ON r.id = l.artist_id
                    JOIN v s ON s.id = l.artist_id GROUP BY l.similar_id) g ON g.id = v.id)""" for i in range(1, ROUNDS + 1)]
    return f"""
WITH p AS MATERIALIZED ({DISTINCT_SIMILAR_PAIRS_SQL}),
l AS MATERIALIZED (SELECT * FROM p WHERE artist_id <> similar_id),
v AS MATERIALIZED (SELECT e.id, coalesce(o.n, 0) AS links_out, coalesce(i.n, 0) AS links_in
  FROM (SELECT artist_id AS id FROM p UNION SELECT similar_id FROM p) e
  LEFT JOIN (SELECT artist_id AS id, count(*) AS n FROM l GROUP BY 1) o ON o.id = e.id
  LEFT JOIN (SELECT similar_id AS id, count(*) AS n FROM l GROUP BY 1) i ON i.id = e.id),
r0 AS MATERIALIZED (SELECT id, 1.0::DOUBLE / (SELECT count(*) FROM v) AS value FROM v),
{", ".join(rounds)}
SELECT v.id AS artist_id, v.links_in, r.value AS pagerank FROM v JOIN r{ROUNDS} r ON r.id = v.id
"""


ARTIST_PAGERANK_SQL = _pagerank_sql()


def agglomerate_artists(spark: SparkSession, data_dir: str, graph_dir: str | None = None) -> DataFrame:
    """Agglomerative clustering of all artists by shared tags: the links that merge groups, by strength.

    All links of a row's strength or more, taken from this result alone, connect the same artists as
    in the whole graph, so one run gives the groups for every strength. ``graph_dir`` holds the saved
    graph, as for the other graph jobs.
    """
    edges = saved_graph(spark, data_dir, graph_dir).where("src <> dst AND commonality >= 1")
    pairs = edges.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(F.max("commonality").alias("weight"))
    return merging_links(pairs).toDF("artist_a", "artist_b", "commonality")
