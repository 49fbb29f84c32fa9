"""K-means jobs over the catalogue: 1-D bands per feature and 2-D hotness clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlab.functions import columns as C
from clusterlab.operators import kmeans as K
from clusterlab.operators.cleaning import distinct_tracks
from clusterlab.operators.indexing import order_statistics
from clusterlab.plans.sqltext import STRICT_HOTNESS_SQL, VALID_SQL, distinct_tracks_sql, kmeans_1d_sql
from clusterlab.session import work_dir
from clusterlab.sources import tables
from clusterlab.sources.text_sinks import write_assignments, write_centroids

FEATURES = ("loudness", "tempo", "duration", "song_hotness")
ROUNDS = 11
BAND_COLUMNS = "cluster_id int, centroid double, size bigint, rounds int"


def seeds_1d(spark: SparkSession, data_dir: str, features=FEATURES) -> dict:
    """Starting centroids per feature from ``cluster_seeds``: {feature: {id: x}}."""
    rows = (tables.cluster_seeds(spark, data_dir).filter(F.col("feature").isin(list(features)))
            .select("feature", "cluster_id", "x").collect())
    out = {f: {} for f in features}
    for r in rows:
        out[r["feature"]][int(r["cluster_id"])] = float(r["x"])
    return out


def seeds_2d(spark: SparkSession, data_dir: str, feature: str = "combined_hotness") -> dict:
    rows = tables.cluster_seeds(spark, data_dir).filter(F.col("feature") == feature).collect()
    return {int(r["cluster_id"]): (float(r["x"]), float(r["y"])) for r in rows}


def feature_points(songs: DataFrame, features=FEATURES) -> DataFrame:
    """One read of the catalogue unpivoted to valid ``(track_id, feature, value)`` points.

    The projection keeps only the columns the features need; copies of a track are
    removed once for all features before the unpivot.
    """
    needed = sorted({"artist_hotness"} | set(features)) if "song_hotness" in features else sorted(set(features))
    tracks = distinct_tracks(songs, *needed)
    entries = [F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"), C.valid_feature(f).alias("ok"))
               for f in features]
    return (tracks.select("track_id", F.explode(F.array(*entries)).alias("p"))
            .select("track_id", "p.feature", "p.value", "p.ok").filter("ok").drop("ok"))


def bands_frame(spark: SparkSession, res: K.KMeansResult, features) -> DataFrame:
    rows = []
    for f in features:
        for cid in sorted(res.centroids[f]):
            rows.append((f, cid, float(res.centroids[f][cid]), int(res.sizes[f][cid]), int(res.rounds[f])))
    return spark.createDataFrame(rows, "feature string, " + BAND_COLUMNS)


def kmeans_features(spark: SparkSession, data_dir: str, features=FEATURES, rounds: int = ROUNDS,
                    tol: float | None = None) -> DataFrame:
    """1-D k-means bands of each feature, from one read of the catalogue."""
    hist = K.weighted_points(feature_points(tables.song_info(spark, data_dir), features), "feature", ["value"])
    res = K.lloyd(hist, "feature", ["value"], seeds_1d(spark, data_dir, features), max_rounds=rounds,
                  tol=tol, on_empty="sentinel")
    return bands_frame(spark, res, features)


def kmeans_all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three k-means bands for loudness, tempo, duration and song hotness, from one read."""
    return kmeans_features(spark, data_dir, FEATURES)


def _one_feature(spark, data_dir, feature):
    return kmeans_features(spark, data_dir, (feature,)).drop("feature")


def kmeans_loudness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three loudness bands: centre and size of each."""
    return _one_feature(spark, data_dir, "loudness")


def kmeans_tempo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three tempo bands: centre and size of each."""
    return _one_feature(spark, data_dir, "tempo")


def kmeans_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three duration bands: centre and size of each."""
    return _one_feature(spark, data_dir, "duration")


def kmeans_hotness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three song-hotness bands over tracks passing the lax hotness rule."""
    return _one_feature(spark, data_dir, "song_hotness")


def kmeans_until_stable(spark: SparkSession, data_dir: str, feature: str = "tempo",
                        tol: float = 0.01) -> DataFrame:
    """1-D bands that stop once no centroid moves more than ``tol`` (at most 11 rounds)."""
    return kmeans_features(spark, data_dir, (feature,), tol=tol).drop("feature")


def _bands_sql(features) -> str:
    ctes, finals = [], []
    for f in features:
        c, fin = kmeans_1d_sql(f, ROUNDS)
        ctes.append(c)
        finals.append(fin)
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(finals)


KMEANS_ALL_FEATURES_SQL = _bands_sql(FEATURES)
KMEANS_LOUDNESS_SQL = ("SELECT cluster_id, centroid, size, rounds FROM (" + _bands_sql(["loudness"]) + ")")
KMEANS_TEMPO_SQL = ("SELECT cluster_id, centroid, size, rounds FROM (" + _bands_sql(["tempo"]) + ")")
KMEANS_DURATION_SQL = ("SELECT cluster_id, centroid, size, rounds FROM (" + _bands_sql(["duration"]) + ")")
KMEANS_HOTNESS_SQL = ("SELECT cluster_id, centroid, size, rounds FROM (" + _bands_sql(["song_hotness"]) + ")")


# ---------------------------------------------------------------- 2-D hotness clusters

def hotness_points(songs: DataFrame, strict: bool = False) -> DataFrame:
    """Distinct tracks with both hotness values (lax rule, or the strict (0, 1] rule)."""
    ok = C.strict_hotness() if strict else C.valid_feature("song_hotness")
    return distinct_tracks(songs.filter(ok), "artist_hotness", "song_hotness")


def _hotness_hist(points: DataFrame) -> DataFrame:
    return K.weighted_points(points.withColumn("grp", F.lit("combined_hotness")), "grp",
                             ["artist_hotness", "song_hotness"])


def combined_hotness_model(spark: SparkSession, data_dir: str, start: dict | None = None,
                           rounds: int = ROUNDS, strict: bool = False, keep_history: bool = False):
    """2-D k-means on (artist hotness, song hotness); empty clusters are removed."""
    points = hotness_points(tables.song_info(spark, data_dir), strict)
    start = start if start is not None else seeds_2d(spark, data_dir)
    res = K.lloyd(_hotness_hist(points), "grp", ["artist_hotness", "song_hotness"],
                  {"combined_hotness": start}, max_rounds=rounds, on_empty="drop", keep_history=keep_history)
    return points, res


def assign_hotness(points: DataFrame, centroids: dict) -> DataFrame:
    """Label each track with its nearest 2-D centroid (ties to the lowest id)."""
    label = K.nearest_2d("artist_hotness", "song_hotness", centroids)
    return points.select("track_id", "artist_hotness", "song_hotness", label.cast("int").alias("cluster_id"))


def kmeans_combined_hotness(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-track 2-D hotness clusters; writes the assignment and centroid text folders.

    The job writes ``out_dir/assignments`` (``track_id,(x,y),cluster_id``) and
    ``out_dir/centroids`` (``(x,y),cluster_id``, the centroids after the last round);
    ``out_dir`` defaults to a new folder under the checkpoint folder. It returns the
    assignments read from the table it wrote, so the result matches the files.
    """
    out_dir = out_dir or work_dir(spark, "kmeans_combined_hotness")
    points, res = combined_hotness_model(spark, data_dir)
    cents = res.centroids["combined_hotness"]
    assigned = assign_hotness(points, cents)
    write_assignments(assigned, f"{out_dir}/assignments", f"{out_dir}/assignments_table")
    write_centroids(spark, cents, f"{out_dir}/centroids")
    return spark.read.parquet(f"{out_dir}/assignments_table")


def kmeans_2d_sql(rounds: int = ROUNDS, where: str = VALID_SQL["song_hotness"]) -> list[str]:
    pts = distinct_tracks_sql("artist_hotness AS x, song_hotness AS y", where)
    parts = [f"pts AS MATERIALIZED ({pts})",
             "c0 AS MATERIALIZED (SELECT cluster_id, x AS cx, y AS cy FROM cluster_seeds "
             "WHERE feature = 'combined_hotness')"]
    for r in range(1, rounds + 2):
        parts.append(
            f"a{r} AS MATERIALIZED (SELECT track_id, x, y, cluster_id FROM (SELECT p.track_id, p.x, p.y, "
            f"c.cluster_id, row_number() OVER (PARTITION BY p.track_id ORDER BY "
            f"sqrt((p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy)), c.cluster_id) AS rn "
            f"FROM pts p, c{r - 1} c) WHERE rn = 1)")
        if r <= rounds:
            parts.append(f"c{r} AS MATERIALIZED (SELECT cluster_id, avg(x) AS cx, avg(y) AS cy "
                         f"FROM a{r} GROUP BY cluster_id)")
    return parts


KMEANS_COMBINED_HOTNESS_SQL = ("WITH " + ",\n".join(kmeans_2d_sql()) +
                               f"\nSELECT track_id, x AS artist_hotness, y AS song_hotness, "
                               f"CAST(cluster_id AS INTEGER) AS cluster_id FROM a{ROUNDS + 1}")


def kmeans_combined_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """2-D hotness clusters over tracks whose two hotness values both lie in (0, 1].

    The same seeds, rounds and empty-cluster rule as :func:`kmeans_combined_hotness`, on
    the strict rows instead of the lax ones; one row per surviving cluster with its centre
    and its size under the final assignment.
    """
    _, res = combined_hotness_model(spark, data_dir, strict=True)
    cents, sizes = res.centroids["combined_hotness"], res.sizes["combined_hotness"]
    rounds = int(res.rounds["combined_hotness"])
    rows = [(int(cid), float(x), float(y), int(sizes.get(cid, 0)), rounds) for cid, (x, y) in sorted(cents.items())]
    return spark.createDataFrame(rows, "cluster_id int, artist_hotness double, song_hotness double, "
                                       "size bigint, rounds int")


KMEANS_COMBINED_STRICT_SQL = ("WITH " + ",\n".join(kmeans_2d_sql(where=STRICT_HOTNESS_SQL)) +
                              f"\nSELECT CAST(c.cluster_id AS INTEGER) AS cluster_id, c.cx AS artist_hotness, "
                              f"c.cy AS song_hotness, CAST(coalesce(z.n, 0) AS BIGINT) AS size, {ROUNDS} AS rounds "
                              f"FROM c{ROUNDS} c LEFT JOIN (SELECT cluster_id, count(*) AS n FROM a{ROUNDS + 1} "
                              f"GROUP BY cluster_id) z ON z.cluster_id = c.cluster_id")


def kmeans_combined_cost_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster squared error of the 2-D hotness k-means after each round.

    A round's cost takes its own assignment and the centroids that it led to.
    """
    points = hotness_points(tables.song_info(spark, data_dir))
    hist = _hotness_hist(points).persist()
    try:
        before = {"combined_hotness": seeds_2d(spark, data_dir)}
        res = K.lloyd(hist, "grp", ["artist_hotness", "song_hotness"], before, max_rounds=ROUNDS,
                      on_empty="drop", keep_history=True)
        rows = []
        for r, cents in enumerate(res.history, start=1):
            c = cents["combined_hotness"]
            cost = K.squared_error(hist, "grp", ["artist_hotness", "song_hotness"], {"combined_hotness": c}, assigned_by=before)
            before = cents
            rows.append((r, float(cost["combined_hotness"]), len(c)))
    finally:
        hist.unpersist()
    return spark.createDataFrame(rows, "round int, cost double, clusters int")


def kmeans_elbow_loudness(spark: SparkSession, data_dir: str, ks=(2, 3, 4, 5, 6)) -> DataFrame:
    """Loudness k-means for several k, each started from evenly spaced order statistics."""
    songs = tables.song_info(spark, data_dir)
    pts = feature_points(songs, ("loudness",))
    hist = K.weighted_points(pts, "feature", ["value"]).persist()
    try:
        n = hist.agg(F.sum("weight")).first()[0] or 0
        rows = []
        if n == 0:
            return spark.createDataFrame(rows, "k int, cost double, empty int")
        want = {k: [((2 * i - 1) * n + 2 * k - 1) // (2 * k) for i in range(1, k + 1)] for k in ks}
        values = order_statistics(hist, "value", "weight", [r for rs in want.values() for r in rs])
        starts = {f"k{k}": {i + 1: values[r] for i, r in enumerate(rs)} for k, rs in want.items()}
        multi = hist.select(F.explode(F.array(*[F.lit(g) for g in starts])).alias("feature"), "value", "weight")
        res = K.lloyd(multi, "feature", ["value"], starts, max_rounds=ROUNDS, on_empty="sentinel")
        cost = K.squared_error(multi, "feature", ["value"], res.centroids)
        for k in ks:
            g = f"k{k}"
            empty = sum(1 for s in res.sizes[g].values() if s == 0)
            rows.append((k, float(cost[g]), empty))
    finally:
        hist.unpersist()
    return spark.createDataFrame(rows, "k int, cost double, empty int")


def loudness_band_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average tempo, duration and song hotness of the tracks in each loudness band."""
    songs = tables.song_info(spark, data_dir)
    tracks = distinct_tracks(songs.filter(C.negative("loudness")), "loudness", "tempo", "duration", "song_hotness")
    hist = K.weighted_points(tracks.select(F.lit("loudness").alias("feature"), F.col("loudness").alias("value")),
                             "feature", ["value"])
    res = K.lloyd(hist, "feature", ["value"], seeds_1d(spark, data_dir, ("loudness",)), max_rounds=ROUNDS)
    label = K.nearest_1d("loudness", res.centroids["loudness"])
    return (tracks.withColumn("cluster_id", label.cast("int"))
            .groupBy("cluster_id")
            .agg(F.count(F.lit(1)).alias("tracks"),
                 F.avg(F.when(C.positive("tempo"), F.col("tempo"))).alias("mean_tempo"),
                 F.avg(F.when(C.positive("duration"), F.col("duration"))).alias("mean_duration"),
                 F.avg(F.when(C.present("song_hotness"), F.col("song_hotness"))).alias("mean_song_hotness")))


def kmeans_threshold_start(spark: SparkSession, data_dir: str, seed: int = 20170418) -> DataFrame:
    """1-D bands started from per-row random thresholds, then 11 Lloyd rounds.

    Each track draws its own thresholds from a keyed hash (repeatable for a seed):
    loudness is label 1 above U - I(10), else 2 above U - I(20), else 3; tempo uses
    U + I(250) and U + I(150); duration U + I(2800) and U + I(800); song hotness U and U.
    U is uniform on [0, 1) and I(n) a uniform integer in [0, n), each a fresh draw. The
    starting centroid of a label is the mean of its tracks (-1.0 when it has none).
    """
    presets = {  # feature: (first threshold, second threshold) as (sign, integer range)
        "loudness": ((-1, 10), (-1, 20)),
        "tempo": ((1, 250), (1, 150)),
        "duration": ((1, 2800), (1, 800)),
        "song_hotness": ((1, 0), (1, 0)),
    }
    pts = feature_points(tables.song_info(spark, data_dir))
    pts = pts.withColumn("_key", F.concat_ws(":", "feature", "track_id"))

    def draw(salt):
        return C.keyed_uniform("_key", seed, salt)

    label = None
    for f, ((s1, n1), (s2, n2)) in presets.items():
        t1 = draw("u1") + F.lit(s1) * F.floor(draw("i1") * n1)
        t2 = draw("u2") + F.lit(s2) * F.floor(draw("i2") * n2)
        e = F.when(F.col("value") > t1, 1).when(F.col("value") > t2, 2).otherwise(3)
        label = F.when(F.col("feature") == f, e) if label is None else label.when(F.col("feature") == f, e)
    start_rows = (pts.withColumn("cluster_id", label).groupBy("feature", "cluster_id")
                  .agg(F.avg("value").alias("c")).collect())
    start = {f: {1: K.EMPTY_CENTROID, 2: K.EMPTY_CENTROID, 3: K.EMPTY_CENTROID} for f in FEATURES}
    for r in start_rows:
        start[r["feature"]][int(r["cluster_id"])] = float(r["c"])
    hist = K.weighted_points(pts, "feature", ["value"])
    res = K.lloyd(hist, "feature", ["value"], start, max_rounds=ROUNDS, on_empty="sentinel")
    return bands_frame(spark, res, FEATURES)


def kmeans_sample_start(spark: SparkSession, data_dir: str, seed: int = 20170418, k: int = 3) -> DataFrame:
    """2-D hotness k-means started from ``k`` tracks drawn without replacement.

    The draw takes the ``k`` tracks with the smallest keyed-hash value (a top-k, not a
    sort), numbered 0..k-1 in that order, so it repeats for a seed.
    """
    songs = tables.song_info(spark, data_dir)
    points = hotness_points(songs)
    drawn = (points.withColumn("_u", C.keyed_uniform("track_id", seed, "centroids"))
             .orderBy("_u", "track_id").limit(k).collect())
    start = {i: (float(r["artist_hotness"]), float(r["song_hotness"])) for i, r in enumerate(drawn)}
    _, res = combined_hotness_model(spark, data_dir, start=start)
    return assign_hotness(points, res.centroids["combined_hotness"])
