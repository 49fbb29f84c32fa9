"""The artist graph: term sets, shared-term edges, hop searches, medoids and components.

Edges run from ``src`` (the listed artist) to ``dst`` (the artist who listed it). Every
search below is a sequence of joins and aggregations, one per hop or round, with the
frontier checkpointed so the lineage stays short and a lost executor only costs the
current hop. Aggregations use partial (map-side) combining, so an artist that is listed
by a large share of all artists does not pile its rows onto one task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clusterlab.functions.columns import shared_count, union_count
from clusterlab.operators.hot_keys import copy, deal, hot_keys
from clusterlab.session import persisted, reliable_checkpoint


def artist_term_sets(clean_terms: DataFrame) -> DataFrame:
    """Each artist's distinct terms, sorted by binary string order, and their number."""
    return (clean_terms.groupBy("artist_id").agg(F.sort_array(F.collect_set("term")).alias("terms"))
            .withColumn("n_terms", F.size("terms").cast("int")))


def distinct_pairs(clean_pairs: DataFrame) -> DataFrame:
    return clean_pairs.select("artist_id", "similar_id").distinct()


def edges_with_terms(pairs: DataFrame, term_sets: DataFrame) -> DataFrame:
    """Attach both ends' term sets; pairs with no terms at either end drop out."""
    a = term_sets.select("artist_id", F.col("terms").alias("terms_a"))
    b = term_sets.select(F.col("artist_id").alias("similar_id"), F.col("terms").alias("terms_b"))
    return pairs.join(a, "artist_id").join(b, "similar_id").select("artist_id", "similar_id", "terms_a", "terms_b")


def commonality_edges(with_terms: DataFrame) -> DataFrame:
    """Directed edges ``similar_id -> artist_id`` weighted by shared terms."""
    return with_terms.select(F.col("similar_id").alias("src"), F.col("artist_id").alias("dst"),
                             shared_count("terms_a", "terms_b").cast("int").alias("commonality"))


def jaccard_edges(with_terms: DataFrame) -> DataFrame:
    shared = shared_count("terms_a", "terms_b")
    union = union_count("terms_a", "terms_b")
    return with_terms.select(F.col("similar_id").alias("src"), F.col("artist_id").alias("dst"),
                             shared.cast("int").alias("commonality"), union.cast("int").alias("union_terms"),
                             (shared / union).alias("jaccard"))


def catalogue_vertices(songs: DataFrame) -> DataFrame:
    """Distinct trimmed, non-empty artist ids of the catalogue."""
    ids = songs.select(F.trim("artist_id").alias("artist_id"))
    return ids.filter(F.length("artist_id") > 0).distinct()


def edges_from(edges: DataFrame, ids: list[str]) -> DataFrame:
    """Edges whose ``src`` is one of a short, bounded list of ids."""
    return edges.filter(F.col("src").isin(ids))


def edges_touching(edges: DataFrame, ids: list[str]) -> DataFrame:
    """Edges with ``src`` or ``dst`` in a short, bounded list of ids (each edge once)."""
    return edges.filter(F.col("src").isin(ids) | F.col("dst").isin(ids))


def strongest_edges(edges: DataFrame) -> DataFrame:
    """Per ``src``, the edge with the highest commonality, ties to the lowest ``dst``."""
    best = edges.groupBy("src").agg(F.min(F.struct((-F.col("commonality")).alias("neg"), F.col("dst"))).alias("b"))
    return best.select("src", F.col("b.dst").alias("dst"), (-F.col("b.neg")).cast("int").alias("commonality"))


CHECKPOINT_EVERY = 4  # hops between merges of the reached layers into one checkpoint


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


class SearchLinks:
    """Edges laid out for searches: dealt by ``dst`` once and cached for every hop of every search.

    A hop then moves only the artists it has reached. Edges of an artist that lists very many
    others are dealt into parts. Use it in a ``with`` block, which frees the cache at its end.
    """

    def __init__(self, edges: DataFrame):
        partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self.hot = reliable_checkpoint(hot_keys(edges, "dst"))
        self.placed = persisted(deal(edges.select("src", "dst"), self.hot, "dst", "src").repartition(partitions, "dst", "_part"))

    def __enter__(self) -> SearchLinks:
        return self

    def __exit__(self, *_) -> None:
        self.placed.unpersist()

    def into(self, reached: DataFrame) -> DataFrame:
        """The rows of ``reached`` (``artist_id`` and others) once for each edge into them, with its ``src``."""
        return self.placed.join(copy(reached.withColumnRenamed("artist_id", "dst"), self.hot, "dst"), ["dst", "_part"])


def nearest_centre_hops(edges: DataFrame, centres: DataFrame, max_hops: int | None = None) -> DataFrame:
    """:func:`search_from_centres` over edges that are searched once."""
    with SearchLinks(edges) as links:
        return search_from_centres(links, centres, max_hops)


def search_from_centres(links: SearchLinks, centres: DataFrame, max_hops: int | None = None) -> DataFrame:
    """For every artist that reaches a centre along ``src -> dst``, the nearest centre.

    Multi-source search run backwards from the centres: hop ``h`` takes the artists first
    reached at hop ``h - 1``, follows edges into them from their ``src`` ends, keeps the
    lowest centre id per artist (every artist of a hop is at the same distance, so the
    lowest id among predecessors is the lowest id at that distance), and drops artists
    already reached. Centres travel as dense integer codes in id order, so the minimum is
    a hash aggregate combined map-side before the shuffle on the artist, and the anti-join
    reuses that partitioning; the search stops when a hop's checkpoint is empty (a scan of
    the files just written). The hop number is read from the rows, so that Spark compiles a
    hop once and not anew for each number. ``centres`` is a short list (its codes are
    numbered in one task and broadcast back at the end). Each hop's new artists are a
    reliable checkpoint, so every plan stays short and a lost executor costs at most the
    current hop; every few hops the layers reached so far are merged into one checkpoint,
    which keeps the anti-join input a single scan. Returns ``(artist_id, center_id,
    hops)``; a centre gets itself at 0 hops.
    """
    codes = reliable_checkpoint(
        centres.select("artist_id").distinct()
        .withColumn("code", F.dense_rank().over(Window.orderBy("artist_id")).cast("int")))
    done = frontier = codes.select("artist_id", "code", F.lit(0).alias("hops"))
    layers, hop = [], 0
    while max_hops is None or hop < max_hops:
        hop += 1
        reached = _union([done] + layers)
        step = (links.into(frontier).groupBy(F.col("src").alias("artist_id"))
                .agg(F.min("code").alias("code"), (F.min("hops") + 1).alias("hops"))
                .join(reached.select("artist_id"), "artist_id", "left_anti"))
        frontier = reliable_checkpoint(step)
        if frontier.isEmpty():
            break
        layers.append(frontier)
        if len(layers) >= CHECKPOINT_EVERY:
            done = reliable_checkpoint(_union([done] + layers))
            layers = []
    names = codes.select(F.col("artist_id").alias("center_id"), "code")
    return _union([done] + layers).join(F.broadcast(names), "code").select("artist_id", "center_id", "hops")


def assign_vertices(vertices: DataFrame, hops: DataFrame) -> DataFrame:
    """Every vertex with its nearest centre and hop count (NULL when none is reachable)."""
    return vertices.join(hops, "artist_id", "left").select("artist_id", "center_id", F.col("hops").cast("int"))


def cluster_medoids(assigned: DataFrame, edges: DataFrame) -> DataFrame:
    """Best-connected member of each cluster.

    A member scores the commonality of the edges that touch it and lie inside its cluster
    (self-loops excluded); the highest score wins, ties to the lowest id. Returns
    ``(center_id, new_center_id, score, members)``.
    """
    members = assigned.filter(F.col("center_id").isNotNull()).select("artist_id", "center_id")
    s = members.select(F.col("artist_id").alias("src"), F.col("center_id").alias("c_src"))
    d = members.select(F.col("artist_id").alias("dst"), F.col("center_id").alias("c_dst"))
    inside = (edges.filter(F.col("src") != F.col("dst")).join(s, "src").join(d, "dst")
              .filter(F.col("c_src") == F.col("c_dst")))
    ends = inside.select(F.explode(F.array(F.col("src"), F.col("dst"))).alias("artist_id"), "commonality")
    scores = ends.groupBy("artist_id").agg(F.sum("commonality").alias("score"))
    scored = members.join(scores, "artist_id", "left").withColumn("score", F.coalesce("score", F.lit(0)).cast("bigint"))
    best = scored.groupBy("center_id").agg(
        F.min(F.struct((-F.col("score")).alias("neg"), F.col("artist_id"))).alias("b"),
        F.count(F.lit(1)).alias("members"))
    return best.select("center_id", F.col("b.artist_id").alias("new_center_id"),
                       (-F.col("b.neg")).cast("bigint").alias("score"), "members")


def reach_within(edges: DataFrame, centres: list[str], max_hops: int) -> DataFrame:
    """Per centre, the artists (other than itself) that reach it in 1..``max_hops`` hops.

    The search carries ``(artist, centre)`` pairs, so its size is bounded by the number of
    centres times the number of artists.
    """
    spark = edges.sparkSession
    e = edges.select("src", "dst").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        start = spark.createDataFrame([(c, c) for c in centres], "artist_id string, center_id string")
        frontier = reliable_checkpoint(start)
        layers = [frontier]
        for _ in range(max_hops):
            reached = layers[0]
            for layer in layers[1:]:
                reached = reached.unionByName(layer)
            step = (e.join(frontier.select(F.col("artist_id").alias("dst"), "center_id"), "dst")
                    .select(F.col("src").alias("artist_id"), "center_id").distinct()
                    .join(reached, ["artist_id", "center_id"], "left_anti"))
            frontier = reliable_checkpoint(step)
            if frontier.isEmpty():
                break
            layers.append(frontier)
        found = layers[0]
        for layer in layers[1:]:
            found = found.unionByName(layer)
        counts = (found.filter(F.col("artist_id") != F.col("center_id"))
                  .groupBy("center_id").agg(F.count(F.lit(1)).alias("reached")))
        return (start.select(F.col("center_id")).join(counts, "center_id", "left")
                .select(F.col("center_id").alias("artist_id"),
                        F.coalesce("reached", F.lit(0)).cast("bigint").alias("reached")))
    finally:
        e.unpersist()


def connected_components(links: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as ``(a, b)`` links.

    Min-label propagation with pointer jumping: each round every vertex takes the lowest
    label among itself and its neighbours, then the label of its label. Labels only fall
    and always name a vertex of the same component, so the loop ends when no label
    changes; each round's labels are checkpointed together with the previous label, so
    the test for change is a scan of that checkpoint rather than another join. Returns ``(artist_id, component_id)``
    where the component id is the smallest id in the component.
    """
    both = (links.select(F.col("a").alias("u"), F.col("b").alias("v"))
            .unionByName(links.select(F.col("b").alias("u"), F.col("a").alias("v")))
            .filter(F.col("u") != F.col("v")).distinct()
            .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        verts = links.select(F.col("a").alias("u")).unionByName(links.select(F.col("b").alias("u"))).distinct()
        labels = reliable_checkpoint(verts.select("u", F.col("u").alias("label")))
        while True:
            offered = both.join(labels.select(F.col("u").alias("v"), F.col("label").alias("nl")), "v") \
                .groupBy("u").agg(F.min("nl").alias("nl"))
            stepped = labels.join(offered, "u", "left").select(
                "u", F.col("label").alias("old"), F.least(F.col("label"), F.coalesce("nl", F.col("label"))).alias("label"))
            jumped = (stepped.join(stepped.select(F.col("u").alias("label"), F.col("label").alias("ll")),
                                   "label", "left")
                      .select("u", "old", F.least(F.col("label"), F.coalesce("ll", F.col("label"))).alias("label")))
            written = reliable_checkpoint(jumped)
            labels = written.select("u", "label")
            if written.filter(F.col("label") != F.col("old")).isEmpty():
                break
        return labels.select(F.col("u").alias("artist_id"), F.col("label").alias("component_id"))
    finally:
        both.unpersist()
