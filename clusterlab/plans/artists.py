"""Artist jobs: popularity, the shared-term graph, and clustering around popular artists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlab.operators import cleaning as CL
from clusterlab.operators import graph as G
from clusterlab.operators import ranking as R
from clusterlab.plans.catalogue import KNOWN_FAMILIARITY_SQL
from clusterlab.session import reliable_checkpoint, work_dir
from clusterlab.sources import tables
from clusterlab.sources.versions import read_latest, read_or_write, write_next

SEEDS = 30
MAX_UPDATES = 11


def clean_artist_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed (artist, term) pairs without missing terms."""
    return CL.clean_artist_terms(tables.artist_terms(spark, data_dir))


def clean_similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed directed (artist, similar artist) pairs without a missing target."""
    return CL.clean_similar_artists(tables.similar_artists(spark, data_dir))


def drop_self_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similar-artist pairs without artists listing themselves."""
    return CL.drop_self_pairs(clean_similar_artists(spark, data_dir))


CLEAN_ARTIST_TERMS_SQL = ("SELECT trim(artist_id) AS artist_id, trim(term) AS term FROM artist_terms "
                          "WHERE term IS NOT NULL AND length(trim(term)) > 0")
CLEAN_SIMILAR_ARTISTS_SQL = ("SELECT trim(artist_id) AS artist_id, trim(similar_id) AS similar_id FROM similar_artists "
                             "WHERE similar_id IS NOT NULL AND length(trim(similar_id)) > 0")
DROP_SELF_PAIRS_SQL = f"SELECT * FROM ({CLEAN_SIMILAR_ARTISTS_SQL}) WHERE artist_id <> similar_id"


def similar_artist_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries each artist lists, self-pairs excluded, repeats counted."""
    return R.similar_artist_count(drop_self_pairs(spark, data_dir))


SIMILAR_ARTIST_COUNT_SQL = f"SELECT artist_id, count(*) AS similar FROM ({DROP_SELF_PAIRS_SQL}) GROUP BY artist_id"


def artist_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """familiarity x songs x similar-artist entries, per artist present in both counts."""
    songs = R.songs_per_artist(CL.known_familiarity(tables.song_info(spark, data_dir)))
    return R.artist_popularity(songs, similar_artist_count(spark, data_dir))


ARTIST_POPULARITY_SQL = f"""
SELECT s.artist_id, s.familiarity, s.songs, c.similar, s.familiarity * s.songs * c.similar AS popularity
FROM (SELECT artist_id, count(*) AS songs, arg_min(artist_familiarity, track_id) AS familiarity
      FROM ({KNOWN_FAMILIARITY_SQL}) GROUP BY artist_id) s
JOIN ({SIMILAR_ARTIST_COUNT_SQL}) c ON c.artist_id = s.artist_id
"""


def trendsetters(spark: SparkSession, data_dir: str, n: int = SEEDS) -> DataFrame:
    """The ``n`` most popular artists, ties by artist_id."""
    pop = artist_popularity(spark, data_dir)
    return R.top_n(pop, n, [F.desc("popularity"), F.asc("artist_id")]).select("rank", "artist_id", "popularity")


TRENDSETTERS_SQL = (f"SELECT CAST(row_number() OVER (ORDER BY popularity DESC, artist_id) AS INTEGER) AS rank, "
                    f"artist_id, popularity FROM ({ARTIST_POPULARITY_SQL}) ORDER BY popularity DESC, artist_id "
                    f"LIMIT {SEEDS}")


def seed_ids(spark: SparkSession, data_dir: str, n: int = SEEDS) -> list[str]:
    """The trendsetter ids (at most ``n``, a bounded list for the driver)."""
    return [r["artist_id"] for r in trendsetters(spark, data_dir, n).orderBy("rank").collect()]


def artist_term_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each artist's distinct terms as a sorted list."""
    return G.artist_term_sets(clean_artist_terms(spark, data_dir))


ARTIST_TERM_SETS_SQL = (f"SELECT artist_id, list_sort(list(DISTINCT term)) AS terms, "
                        f"CAST(count(DISTINCT term) AS INTEGER) AS n_terms FROM ({CLEAN_ARTIST_TERMS_SQL}) "
                        f"GROUP BY artist_id")


def distinct_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The similar-artist list without repeated pairs (self-pairs kept)."""
    return G.distinct_pairs(clean_similar_artists(spark, data_dir))


DISTINCT_SIMILAR_PAIRS_SQL = f"SELECT DISTINCT artist_id, similar_id FROM ({CLEAN_SIMILAR_ARTISTS_SQL})"


def edges_with_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct pairs with both artists' term sets."""
    return G.edges_with_terms(distinct_similar_pairs(spark, data_dir), artist_term_sets(spark, data_dir))


EDGES_WITH_TERMS_SQL = f"""
SELECT p.artist_id, p.similar_id, a.terms AS terms_a, b.terms AS terms_b
FROM ({DISTINCT_SIMILAR_PAIRS_SQL}) p
JOIN ({ARTIST_TERM_SETS_SQL}) a ON a.artist_id = p.artist_id
JOIN ({ARTIST_TERM_SETS_SQL}) b ON b.artist_id = p.similar_id
"""


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges ``similar_id -> artist_id`` weighted by shared terms (not persisted)."""
    return G.commonality_edges(edges_with_terms(spark, data_dir))


def commonality_graph(spark: SparkSession, data_dir: str, graph_dir: str | None = None) -> DataFrame:
    """The artist graph, kept as an edge table that the other graph jobs can read.

    Each run writes the table's next version in ``graph_dir`` (by default a new folder under the
    checkpoint folder) and returns it as written. Give the jobs below the same ``graph_dir`` and
    they read its newest version instead of building the graph again.
    """
    return write_next(graph_edges(spark, data_dir), graph_dir or work_dir(spark, "commonality_graph"))


COMMONALITY_GRAPH_SQL = (f"SELECT similar_id AS src, artist_id AS dst, "
                         f"CAST(len(list_intersect(terms_a, terms_b)) AS INTEGER) AS commonality "
                         f"FROM ({EDGES_WITH_TERMS_SQL})")


def artist_term_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jaccard similarity of the two artists' term sets on each graph edge."""
    return G.jaccard_edges(edges_with_terms(spark, data_dir))


ARTIST_TERM_JACCARD_SQL = (f"SELECT similar_id AS src, artist_id AS dst, "
                           f"CAST(len(list_intersect(terms_a, terms_b)) AS INTEGER) AS commonality, "
                           f"CAST(len(list_distinct(list_concat(terms_a, terms_b))) AS INTEGER) AS union_terms, "
                           f"len(list_intersect(terms_a, terms_b)) / len(list_distinct(list_concat(terms_a, terms_b))) "
                           f"AS jaccard FROM ({EDGES_WITH_TERMS_SQL})")


def reciprocal_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs that list each other, with their shared-term count (0 without terms)."""
    pairs = CL.drop_self_pairs(distinct_similar_pairs(spark, data_dir))
    back = pairs.select(F.col("similar_id").alias("artist_id"), F.col("artist_id").alias("similar_id"))
    mutual = (pairs.filter(F.col("artist_id") < F.col("similar_id"))
              .join(back, ["artist_id", "similar_id"], "left_semi"))
    sets = artist_term_sets(spark, data_dir)
    a = sets.select(F.col("artist_id").alias("artist_a"), F.col("terms").alias("ta"))
    b = sets.select(F.col("artist_id").alias("artist_b"), F.col("terms").alias("tb"))
    j = (mutual.select(F.col("artist_id").alias("artist_a"), F.col("similar_id").alias("artist_b"))
         .join(a, "artist_a", "left").join(b, "artist_b", "left"))
    common = F.when(F.col("ta").isNull() | F.col("tb").isNull(), F.lit(0)).otherwise(
        F.size(F.array_intersect("ta", "tb")))
    return j.select("artist_a", "artist_b", common.cast("int").alias("common_terms"))


RECIPROCAL_SIMILAR_PAIRS_SQL = f"""
WITH p AS (SELECT * FROM ({DISTINCT_SIMILAR_PAIRS_SQL}) WHERE artist_id <> similar_id),
     s AS ({ARTIST_TERM_SETS_SQL})
SELECT p.artist_id AS artist_a, p.similar_id AS artist_b,
       CAST(coalesce(len(list_intersect(sa.terms, sb.terms)), 0) AS INTEGER) AS common_terms
FROM p JOIN p q ON q.artist_id = p.similar_id AND q.similar_id = p.artist_id
LEFT JOIN s sa ON sa.artist_id = p.artist_id LEFT JOIN s sb ON sb.artist_id = p.similar_id
WHERE p.artist_id < p.similar_id
"""


def artist_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trimmed, non-empty artist ids of the catalogue."""
    return G.catalogue_vertices(tables.song_info(spark, data_dir))


ARTIST_VERTICES_SQL = "SELECT DISTINCT trim(artist_id) AS artist_id FROM song_info WHERE length(trim(artist_id)) > 0"


def _edges(spark: SparkSession, data_dir: str, graph_dir: str | None) -> DataFrame:
    """Edges for a job that reads them once: saved ones if there is a folder for them."""
    return saved_graph(spark, data_dir, graph_dir) if graph_dir else graph_edges(spark, data_dir)


def seed_outgoing_edges(spark: SparkSession, data_dir: str, graph_dir: str | None = None) -> DataFrame:
    """Graph edges leaving any trendsetter."""
    return G.edges_from(_edges(spark, data_dir, graph_dir), seed_ids(spark, data_dir))


def seed_incident_edges(spark: SparkSession, data_dir: str, graph_dir: str | None = None) -> DataFrame:
    """Graph edges touching any trendsetter at either end."""
    return G.edges_touching(_edges(spark, data_dir, graph_dir), seed_ids(spark, data_dir))


SEED_OUTGOING_EDGES_SQL = (f"SELECT * FROM ({COMMONALITY_GRAPH_SQL}) WHERE src IN "
                           f"(SELECT artist_id FROM ({TRENDSETTERS_SQL}))")
SEED_INCIDENT_EDGES_SQL = (f"SELECT * FROM ({COMMONALITY_GRAPH_SQL}) WHERE src IN "
                           f"(SELECT artist_id FROM ({TRENDSETTERS_SQL})) OR dst IN "
                           f"(SELECT artist_id FROM ({TRENDSETTERS_SQL}))")


def strongest_edge(spark: SparkSession, data_dir: str, graph_dir: str | None = None) -> DataFrame:
    """Per artist, its outgoing edge with the most shared terms (ties to the lowest dst)."""
    return G.strongest_edges(_edges(spark, data_dir, graph_dir))


STRONGEST_EDGE_SQL = (f"SELECT src, dst, commonality FROM (SELECT *, row_number() OVER (PARTITION BY src "
                      f"ORDER BY commonality DESC, dst) AS rn FROM ({COMMONALITY_GRAPH_SQL})) WHERE rn = 1")


def saved_graph(spark: SparkSession, data_dir: str, graph_dir: str | None = None) -> DataFrame:
    """The newest edge table in ``graph_dir``, written there first if there is none."""
    return read_or_write(spark, graph_dir or work_dir(spark, "commonality_graph"), lambda: graph_edges(spark, data_dir))


def _centres(spark: SparkSession, ids: list[str]) -> DataFrame:
    return spark.createDataFrame([(i,) for i in ids], "artist_id string")


def nearest_seed_hops(spark: SparkSession, data_dir: str, graph_dir: str | None = None) -> DataFrame:
    """Every catalogue artist with the trendsetter it reaches in the fewest hops."""
    hops = G.nearest_centre_hops(saved_graph(spark, data_dir, graph_dir), _centres(spark, seed_ids(spark, data_dir)))
    return G.assign_vertices(artist_vertices(spark, data_dir), hops)


def cluster_medoids(spark: SparkSession, data_dir: str, graph_dir: str | None = None) -> DataFrame:
    """One clustering update: each trendsetter cluster's best-connected member."""
    edges = saved_graph(spark, data_dir, graph_dir)
    hops = G.nearest_centre_hops(edges, _centres(spark, seed_ids(spark, data_dir)))
    return G.cluster_medoids(G.assign_vertices(artist_vertices(spark, data_dir), hops), edges)


def graph_clusters(spark: SparkSession, edges: DataFrame, vertices: DataFrame, seeds: list[str],
                   max_updates: int = MAX_UPDATES, rounds_dir: str | None = None) -> DataFrame:
    """Cluster vertices around centres, moving each centre to its cluster's medoid.

    Rounds assign every vertex to its nearest centre and move each centre to the best
    connected member, until the centre set repeats or ``max_updates`` updates are made. If
    the centres still moved in the last update, the vertices are assigned once more. With
    ``rounds_dir`` the centres of each completed round are written there, and a later call
    goes on after the last one.
    """
    centres, rounds, settled, assigned = sorted(seeds), 0, False, None
    saved = read_latest(spark, rounds_dir) if rounds_dir else None
    if saved is not None:
        rows = saved.collect()  # one row for each centre
        centres, rounds, settled = sorted(r["artist_id"] for r in rows), rows[0]["round"], rows[0]["settled"]
    with G.SearchLinks(edges) as links:
        def assign() -> DataFrame:
            return reliable_checkpoint(G.assign_vertices(vertices, G.search_from_centres(links, _centres(spark, centres))))

        while not settled and rounds < max_updates:
            assigned = assign()
            moved = sorted(r["new_center_id"] for r in G.cluster_medoids(assigned, edges).collect())
            rounds, settled, centres = rounds + 1, moved == centres, moved
            if rounds_dir and moved:
                write_next(spark.createDataFrame([(rounds, c, settled) for c in centres],
                                                 "round int, artist_id string, settled boolean").coalesce(1), rounds_dir)
        if assigned is None or not settled:
            assigned = assign()
    return assigned.withColumn("rounds", F.lit(rounds).cast("int"))


def artist_graph_clusters(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Artists clustered around the 30 most popular ones over the shared-term graph.

    The graph, the artists to cluster, the first centres and those of each completed round are
    tables in ``out_dir`` (by default a new folder under the checkpoint folder). A job that was
    stopped goes on after its last completed round when it is run again with the same
    ``out_dir``, in the same application or another one. Take a new folder for new data.
    """
    out_dir = out_dir or work_dir(spark, "artist_graph_clusters")
    edges = saved_graph(spark, data_dir, f"{out_dir}/graph")
    vertices = read_or_write(spark, f"{out_dir}/vertices", lambda: artist_vertices(spark, data_dir))
    seeds = read_or_write(spark, f"{out_dir}/seeds", lambda: _centres(spark, seed_ids(spark, data_dir)).coalesce(1))
    return graph_clusters(spark, edges, vertices, [r["artist_id"] for r in seeds.collect()], rounds_dir=f"{out_dir}/rounds")


def cluster_stability(spark: SparkSession, edges: DataFrame, vertices: DataFrame, seeds: list[str],
                      max_updates: int = MAX_UPDATES) -> DataFrame:
    """How the clustering of :func:`graph_clusters` settles, one row per medoid update.

    Round ``r`` assigns every vertex to the centres of that round (the seeds in round 1)
    and moves each centre to its cluster's medoid, stopping as :func:`graph_clusters`
    does. Each round's assignment is a reliable checkpoint and is compared with the
    previous one by a join on the artist; only the per-round counts reach the driver.
    Returns ``(round, centres, centres_moved, artists_reassigned, unreached)``, where
    ``artists_reassigned`` counts artists whose assigned centre differs from the previous
    round's (NULL in round 1).
    """
    with G.SearchLinks(edges) as links:
        return _stability(spark, edges, links, vertices, seeds, max_updates)


def _stability(spark, edges, links, vertices, seeds, max_updates) -> DataFrame:
    centres, prev, rows = sorted(seeds), None, []
    for rnd in range(1, max_updates + 1):
        assigned = reliable_checkpoint(G.assign_vertices(vertices, G.search_from_centres(links, _centres(spark, centres))))
        moved = sorted(r["new_center_id"] for r in G.cluster_medoids(assigned, edges).collect())
        unreached = F.count(F.when(F.col("center_id").isNull(), 1)).alias("unreached")
        if prev is None:
            stats = assigned.agg(unreached, F.lit(None).cast("bigint").alias("changed")).first()
        else:
            old = prev.select("artist_id", F.col("center_id").alias("old"))
            differs = ~F.col("center_id").eqNullSafe(F.col("old"))
            stats = assigned.join(old, "artist_id").agg(unreached, F.count(F.when(differs, 1)).alias("changed")).first()
        rows.append((rnd, len(centres), len(set(moved) - set(centres)), stats["changed"], int(stats["unreached"])))
        prev = assigned
        if moved == centres:
            break
        centres = moved
    return spark.createDataFrame(rows, "round int, centres int, centres_moved int, artists_reassigned bigint, "
                                       "unreached bigint")


def artist_cluster_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per medoid update of the artist graph clustering: centres moved and artists reassigned."""
    edges = saved_graph(spark, data_dir)
    vertices = reliable_checkpoint(artist_vertices(spark, data_dir))
    return cluster_stability(spark, edges, vertices, seed_ids(spark, data_dir))


def artist_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each final graph cluster: members, mean familiarity and most common term."""
    clusters = artist_graph_clusters(spark, data_dir).filter(F.col("center_id").isNotNull()) \
        .select("artist_id", "center_id")
    fam = R.songs_per_artist(CL.known_familiarity(tables.song_info(spark, data_dir))).select("artist_id", "familiarity")
    base = (clusters.join(fam, "artist_id", "left").groupBy("center_id")
            .agg(F.count(F.lit(1)).alias("members"), F.avg("familiarity").alias("mean_familiarity")))
    terms = clean_artist_terms(spark, data_dir).select("artist_id", "term").distinct()
    counts = clusters.join(terms, "artist_id").groupBy("center_id", "term").agg(F.count(F.lit(1)).alias("n"))
    top = counts.groupBy("center_id").agg(F.min(F.struct((-F.col("n")).alias("neg"), "term")).alias("t"))
    return (base.join(top, "center_id", "left")
            .select("center_id", "members", "mean_familiarity", F.col("t.term").alias("top_term")))


def similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of artists in the similarity list, ignoring direction."""
    links = clean_similar_artists(spark, data_dir).select(F.col("artist_id").alias("a"),
                                                          F.col("similar_id").alias("b"))
    comp = G.connected_components(links)
    sizes = comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component_id").select("artist_id", "component_id", "component_size")


def artist_reach_within_hops(spark: SparkSession, data_dir: str, h: int = 3) -> DataFrame:
    """Per trendsetter, the artists that reach it within ``h`` hops."""
    return G.reach_within(saved_graph(spark, data_dir), seed_ids(spark, data_dir), h)


def term_artist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct artists per trimmed, lower-cased term."""
    pairs = CL.normalised_terms(tables.artist_terms(spark, data_dir)).distinct()
    return pairs.groupBy("term").agg(F.count(F.lit(1)).alias("artists"))


TERM_ARTIST_COUNTS_SQL = ("SELECT lower(trim(term)) AS term, count(DISTINCT trim(artist_id)) AS artists "
                          "FROM artist_terms WHERE term IS NOT NULL AND length(trim(term)) > 0 "
                          "GROUP BY lower(trim(term))")
