"""Jobs that bring artists' tags together with their songs: a directory, tag profiles, common tag sets."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlab.functions import columns as C
from clusterlab.operators import cleaning as CL
from clusterlab.operators.hot_keys import spread_join
from clusterlab.operators.ranking import top_per_group
from clusterlab.plans.artists import ARTIST_VERTICES_SQL, DISTINCT_SIMILAR_PAIRS_SQL, distinct_similar_pairs
from clusterlab.session import reliable_checkpoint, work_dir
from clusterlab.sources import tables
from clusterlab.sources.versions import write_next

TOP_SONGS = 10
ONE_IN = 50  # a common tag set is carried by at least one in 50 artists

_TAGS_SQL = """SELECT trim(artist_id) AS artist_id, lower(trim(term)) AS term, term_weight FROM artist_terms
WHERE term IS NOT NULL AND length(trim(term)) > 0"""


# ------------------------------------------------------------------ directory

def artist_names(songs: DataFrame) -> DataFrame:
    """Per artist with an id: its number of tracks and the name that most of them carry, ties to the smallest."""
    tracks = (CL.distinct_tracks(songs, "artist_id", "artist_name")
              .select(F.trim("artist_id").alias("artist_id"), C.blank_to_null("artist_name").alias("name"))
              .where(F.length("artist_id") > 0))
    spelled = tracks.groupBy("artist_id", "name").agg(F.count(F.lit(1)).alias("n"))
    most = F.min(F.when(F.col("name").isNotNull(), F.struct(-F.col("n"), "name")))
    return spelled.groupBy("artist_id").agg(most.getField("name").alias("name"), F.sum("n").alias("songs"))


def _listed(rows: DataFrame, order: list, entry, name: str) -> DataFrame:
    """One list of ``entry`` per artist, in ``order``."""
    items = F.array_sort(F.collect_list(F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)], entry.alias("entry"))))
    return rows.groupBy("artist_id").agg(items.getField("entry").alias(name))


def directory(songs: DataFrame, terms: DataFrame, pairs: DataFrame) -> DataFrame:
    """One record per artist: name, number of songs, tags by weight, hottest songs and similar artists.

    ``pairs`` are distinct (artist_id, similar_id), read several times. An artist's songs are cut to
    the hottest before they meet, and artists that a large share lists have their listings dealt
    into parts. An artist without entries for a list has an empty one.
    """
    names = reliable_checkpoint(artist_names(songs))
    weight = F.max(F.when(C.present("term_weight"), F.col("term_weight")))
    tags = (terms.select(F.trim("artist_id").alias("artist_id"), F.lower(C.trimmed("term")).alias("term"), "term_weight")
            .where(F.length("term") > 0).groupBy("artist_id", "term").agg(weight.alias("weight")))
    tag_lists = _listed(tags, [F.col("weight").isNull(), -F.col("weight"), F.col("term")], F.col("term"), "terms")

    hot = (songs.where(C.present("song_hotness"))
           .select(F.trim("artist_id").alias("artist_id"), "track_id", "title", "song_hotness"))
    hottest = top_per_group(hot, "artist_id", "song_hotness", "track_id", TOP_SONGS)
    songs_lists = _listed(hottest, [F.col("rank")], F.struct("track_id", "title"), "top_songs")

    known = names.select(F.col("artist_id").alias("similar_id"), "name")
    similar = spread_join(CL.drop_self_pairs(pairs), known, "similar_id", "artist_id")
    similar_lists = _listed(similar, [F.col("similar_id")], F.struct(F.col("similar_id").alias("artist_id"), "name"), "similar")

    found = names
    for lists in (tag_lists, songs_lists, similar_lists):
        found = found.join(lists, "artist_id", "left")
    return found.select("artist_id", "name", "songs", *[F.coalesce(c, F.array()).alias(c) for c in ("terms", "top_songs", "similar")])


def artist_directory(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish one JSON record per artist, one to a line, for a catalogue website.

    Each run writes a whole new version in ``out_dir`` (by default a new folder under the checkpoint
    folder), which replaces the earlier one once its ``_SUCCESS`` marker is there.
    """
    pairs = reliable_checkpoint(distinct_similar_pairs(spark, data_dir))
    records = directory(tables.song_info(spark, data_dir), tables.artist_terms(spark, data_dir), pairs)
    return write_next(records, out_dir or work_dir(spark, "artist_directory"), "json")


ARTIST_DIRECTORY_SQL = f"""
WITH t AS MATERIALIZED (SELECT DISTINCT track_id, title, song_hotness, trim(artist_id) AS artist_id, nullif(trim(artist_name), '') AS name FROM song_info),
v AS ({ARTIST_VERTICES_SQL}),
s AS (SELECT artist_id, count(*) AS songs FROM t GROUP BY ALL),
n AS (SELECT artist_id, name FROM (SELECT artist_id, name, row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, name) AS rn
                                   FROM t WHERE name IS NOT NULL GROUP BY artist_id, name) WHERE rn = 1),
w AS (SELECT artist_id, term, max(term_weight) FILTER (NOT isnan(term_weight)) AS weight FROM ({_TAGS_SQL}) GROUP BY ALL),
g AS (SELECT artist_id, list(term ORDER BY weight DESC NULLS LAST, term) AS terms FROM w GROUP BY ALL),
h AS (SELECT artist_id, list([track_id, title] ORDER BY rn) AS top_songs
      FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY song_hotness DESC, track_id) AS rn
            FROM t WHERE song_hotness IS NOT NULL AND NOT isnan(song_hotness)) WHERE rn <= {TOP_SONGS} GROUP BY ALL),
p AS (SELECT p.artist_id, list([p.similar_id, n.name] ORDER BY p.similar_id) AS similar
      FROM ({DISTINCT_SIMILAR_PAIRS_SQL}) p JOIN v ON v.artist_id = p.similar_id LEFT JOIN n ON n.artist_id = p.similar_id
      WHERE p.artist_id <> p.similar_id GROUP BY ALL)
SELECT v.artist_id, n.name, s.songs, coalesce(g.terms, []) AS terms, coalesce(h.top_songs, []) AS top_songs, coalesce(p.similar, []) AS similar
FROM v JOIN s USING (artist_id) LEFT JOIN n USING (artist_id) LEFT JOIN g USING (artist_id) LEFT JOIN h USING (artist_id)
LEFT JOIN p USING (artist_id)
"""


# ------------------------------------------------------------------ sound of a tag

MEASURES = {"loudness": C.negative, "tempo": C.positive, "duration": C.positive, "song_hotness": C.present}


def tag_profiles(songs: DataFrame, tags: DataFrame) -> DataFrame:
    """Mean sound and hotness of the tracks behind each term of ``tags`` (distinct artist_id, term).

    Tracks are summed per artist first, so that a term meets one row per artist, not one per track.
    """
    tracks = CL.distinct_tracks(songs, "artist_id", *MEASURES).withColumn("artist_id", C.trimmed("artist_id"))
    sums = [F.sum(F.when(valid(m), F.col(m))).alias(m) for m, valid in MEASURES.items()]
    counts = [F.count(F.when(valid(m), 1)).alias(f"n_{m}") for m, valid in MEASURES.items()]
    artists = tracks.groupBy("artist_id").agg(F.count(F.lit(1)).alias("tracks"), *sums, *counts)
    means = [F.try_divide(F.sum(m), F.sum(f"n_{m}")).alias(f"mean_{m}") for m in MEASURES]
    return tags.join(artists, "artist_id").groupBy("term").agg(F.sum("tracks").alias("tracks"), *means)


def tag_sound_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does a genre predict hotness? Mean sound and song hotness behind each artist tag."""
    return tag_profiles(tables.song_info(spark, data_dir), CL.normalised_terms(tables.artist_terms(spark, data_dir)).distinct())


TAG_SOUND_PROFILE_SQL = f"""
SELECT term, count(*) AS tracks, avg(loudness) FILTER (NOT isnan(loudness) AND loudness < 0) AS mean_loudness,
       avg(tempo) FILTER (NOT isnan(tempo) AND tempo > 0) AS mean_tempo,
       avg(duration) FILTER (NOT isnan(duration) AND duration > 0) AS mean_duration,
       avg(song_hotness) FILTER (NOT isnan(song_hotness)) AS mean_song_hotness
FROM (SELECT DISTINCT track_id, trim(artist_id) AS artist_id, loudness, tempo, duration, song_hotness FROM song_info)
JOIN (SELECT DISTINCT artist_id, term FROM ({_TAGS_SQL})) USING (artist_id) GROUP BY term
"""


# ------------------------------------------------------------------ tags that go together

def frequent_tag_sets(tags: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """Every set of terms that at least one in ``one_in`` tagged artists carries, whatever its size.

    ``tags`` are distinct (artist_id, term). Frequent-pattern growth counts sets without listing the
    candidates; each task grows the patterns of its own share of the terms.
    """
    carried = reliable_checkpoint(tags.groupBy("artist_id").agg(F.collect_list("term").alias("items")).select("items"))
    artists = carried.count()
    if not artists:
        return tags.sparkSession.createDataFrame([], "terms array<string>, n_terms int, artists bigint, share double")
    least = -(-artists // one_in)
    # Half an artist below the least number: the share is multiplied out again and rounded up.
    found = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / artists).fit(carried).freqItemsets
    return found.select(F.array_sort("items").alias("terms"), F.size("items").alias("n_terms"), F.col("freq").alias("artists"),
                        (F.col("freq") / artists).alias("share"))


def common_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tags go together: all combinations that at least 2 % of the tagged artists carry."""
    return frequent_tag_sets(CL.normalised_terms(tables.artist_terms(spark, data_dir)).distinct())


COMMON_TAG_SETS_SQL = f"""
WITH RECURSIVE p AS MATERIALIZED (SELECT DISTINCT artist_id, term FROM ({_TAGS_SQL})),
n AS MATERIALIZED (SELECT count(DISTINCT artist_id) AS n FROM p),
f AS MATERIALIZED (SELECT term, list(artist_id) AS carriers FROM p GROUP BY term HAVING {ONE_IN} * count(*) >= (SELECT n FROM n)),
s AS (SELECT [term] AS terms, carriers FROM f
      UNION ALL
      SELECT terms, carriers FROM (SELECT list_append(s.terms, f.term) AS terms, list_intersect(s.carriers, f.carriers) AS carriers
                                   FROM s JOIN f ON f.term > s.terms[-1]) WHERE {ONE_IN} * len(carriers) >= (SELECT n FROM n))
SELECT terms, CAST(len(terms) AS INTEGER) AS n_terms, len(carriers) AS artists, len(carriers) / n AS share FROM s, n
"""
