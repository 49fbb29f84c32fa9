"""Label new tracks with the bands that k-means found in the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlab.functions import columns as C
from clusterlab.operators import kmeans as K
from clusterlab.plans.kmeans_jobs import FEATURES, KMEANS_ALL_FEATURES_SQL, kmeans_all_features
from clusterlab.plans.landing_jobs import INGEST_SONG_FILE_SQL, parse_song_files
from clusterlab.plans.sqltext import VALID_SQL
from clusterlab.session import work_dir
from clusterlab.sources.versions import read_latest, write_next


def label_features(tracks: DataFrame, bands: DataFrame) -> DataFrame:
    """The nearest band of each valid feature of each track; ties go to the highest id.

    ``bands`` has a row for each feature and band, as the k-means jobs return them.
    """
    centroids: dict[str, dict[int, float]] = {}
    for row in bands.select("feature", "cluster_id", "centroid").collect():
        centroids.setdefault(row["feature"], {})[row["cluster_id"]] = row["centroid"]
    known = [f for f in FEATURES if f in centroids]
    if not known:
        return tracks.sparkSession.createDataFrame([], "track_id string, feature string, value double, cluster_id int, centroid double")
    values = F.array(*[F.struct(F.lit(f).alias("feature"), F.when(C.valid_feature(f), F.col(f)).alias("value")) for f in known])
    rows = tracks.select("track_id", F.inline(values)).where(F.col("value").isNotNull())
    labelled = K.assign_1d(rows, "feature", "value", centroids)
    names = F.create_map(*[F.lit(x) for f in known for i, c in centroids[f].items() for x in (f"{f}:{i}", c)])
    return labelled.withColumn("centroid", names[F.concat_ws(":", "feature", "cluster_id")])


def label_delivered_songs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Newly delivered songs with the catalogue's loudness, tempo, duration and hotness bands.

    The bands are learned from the catalogue once and saved at ``out_dir/bands`` (default: a new
    folder under the checkpoint folder). Running again with the same ``out_dir`` labels from the
    saved bands; delivered songs never move them.
    """
    out_dir = out_dir or work_dir(spark, "labels")
    bands = read_latest(spark, f"{out_dir}/bands")
    if bands is None:
        bands = write_next(kmeans_all_features(spark, data_dir), f"{out_dir}/bands")
    return label_features(parse_song_files(spark, data_dir)[0], bands)


LABEL_DELIVERED_SONGS_SQL = f"""
WITH bands AS MATERIALIZED ({KMEANS_ALL_FEATURES_SQL}), new AS MATERIALIZED ({INGEST_SONG_FILE_SQL}),
p AS ({" UNION ALL ".join(f"SELECT track_id, '{f}' AS feature, {f} AS value FROM new WHERE {VALID_SQL[f]}" for f in FEATURES)})
SELECT track_id, feature, value, cluster_id, centroid FROM (
  SELECT p.*, b.cluster_id, b.centroid, row_number() OVER (PARTITION BY p.track_id, p.feature
         ORDER BY abs(p.value - b.centroid), b.cluster_id DESC) AS rn
  FROM p JOIN bands b USING (feature)) WHERE rn = 1
"""
