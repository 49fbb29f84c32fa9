"""Cleaning and validity filters over the catalogue and the artist lists.

Filters are applied before any shuffle so the Parquet reader can push them down, and
each operator selects only the columns it returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterlab.functions import columns as C


def distinct_tracks(songs: DataFrame, *cols: str) -> DataFrame:
    """One row per track_id, keeping ``cols``.

    Rows equal in track_id are whole-row copies, so any copy will do; the shuffle on
    track_id is combined map-side and only carries the projected columns.
    """
    return songs.select("track_id", *cols).dropDuplicates(["track_id"])


def valid_tracks(songs: DataFrame, predicate, *cols: str) -> DataFrame:
    """Distinct tracks passing ``predicate``, filtered before the de-duplication."""
    return distinct_tracks(songs.filter(predicate), *cols)


def valid_loudness(songs: DataFrame) -> DataFrame:
    return valid_tracks(songs, C.negative("loudness"), "loudness")


def valid_tempo(songs: DataFrame) -> DataFrame:
    return valid_tracks(songs, C.positive("tempo"), "tempo")


def valid_duration(songs: DataFrame) -> DataFrame:
    return valid_tracks(songs, C.positive("duration"), "duration")


def valid_hotness(songs: DataFrame) -> DataFrame:
    """Lax rule: both hotness values present, no range check."""
    return valid_tracks(songs, C.valid_feature("song_hotness"), "artist_hotness", "song_hotness")


def valid_combined_hotness(songs: DataFrame) -> DataFrame:
    """Strict rule: both hotness values in (0, 1]."""
    return valid_tracks(songs, C.strict_hotness(), "artist_hotness", "song_hotness")


def valid_artists(songs: DataFrame) -> DataFrame:
    """Song rows fit for artist analysis, with trimmed artist id and name."""
    ok = (C.positive("artist_familiarity") & C.present("artist_hotness")
          & (F.length(F.trim("artist_id")) > 0) & (F.length(F.trim("artist_name")) > 0))
    return (distinct_tracks(songs.filter(ok), "artist_id", "artist_name", "artist_familiarity")
            .select("track_id", F.trim("artist_id").alias("artist_id"),
                    F.trim("artist_name").alias("artist_name"), "artist_familiarity"))


def known_familiarity(songs: DataFrame) -> DataFrame:
    """Tracks with a present familiarity (zero kept), with the artist id as stored."""
    return valid_tracks(songs, C.present("artist_familiarity"), "artist_id", "artist_familiarity")


def clean_artist_terms(terms: DataFrame) -> DataFrame:
    """Trimmed (artist_id, term) pairs without missing terms; repeats kept."""
    t = terms.select(C.trimmed("artist_id").alias("artist_id"), C.trimmed("term").alias("term"))
    return t.filter(F.col("term").isNotNull() & (F.length("term") > 0))


def clean_similar_artists(similar: DataFrame) -> DataFrame:
    """Trimmed directed (artist_id, similar_id) pairs without a missing target; repeats kept."""
    s = similar.select(C.trimmed("artist_id").alias("artist_id"), C.trimmed("similar_id").alias("similar_id"))
    return s.filter(F.col("similar_id").isNotNull() & (F.length("similar_id") > 0))


def drop_self_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs whose two ids differ (exact, case-sensitive)."""
    return pairs.filter(F.col("artist_id") != F.col("similar_id"))


def normalised_terms(terms: DataFrame) -> DataFrame:
    """(artist_id, term) with the term trimmed and lower-cased; missing terms dropped."""
    t = terms.select(C.trimmed("artist_id").alias("artist_id"), F.lower(C.trimmed("term")).alias("term"))
    return t.filter(F.col("term").isNotNull() & (F.length("term") > 0))
