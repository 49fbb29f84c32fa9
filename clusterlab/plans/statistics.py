"""Statistical jobs: approximate quantiles and counts, similar tag profiles, models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlab.functions import columns as C
from clusterlab.functions.columns import keyed_uniform
from clusterlab.operators import approx as A
from clusterlab.operators import cleaning as CL
from clusterlab.operators import graph as G
from clusterlab.operators import models as M
from clusterlab.operators.ranking import top_n
from clusterlab.plans.kmeans_jobs import feature_points
from clusterlab.sources import tables

DECILES = [round(0.1 * i, 1) for i in range(1, 10)]
REGRESSORS = ["loudness", "tempo", "duration"]
CLASSIFIER_FEATURES = ["loudness", "tempo", "duration", "artist_familiarity", "artist_hotness"]


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of loudness, tempo and duration (rank error at most n/10000)."""
    pts = feature_points(tables.song_info(spark, data_dir), ("loudness", "tempo", "duration"))
    return A.grouped_quantiles(pts, "feature", "value", DECILES)


def approx_term_artist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct artists per normalised term (exact for small counts)."""
    pairs = CL.normalised_terms(tables.artist_terms(spark, data_dir))
    return A.distinct_counts(pairs, "term", "artist_id").withColumnRenamed("count", "artists")


def approx_top_terms(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` terms carried by the most artists, by estimated distinct count."""
    counts = approx_term_artist_counts(spark, data_dir)
    return top_n(counts, n, [F.desc("artists"), F.asc("term")]).select("rank", "term", "artists")


def approx_similar_term_profiles(spark: SparkSession, data_dir: str, threshold: float = 0.8,
                                 min_terms: int = 3) -> DataFrame:
    """Artist pairs with highly overlapping lower-cased term sets, found by MinHash LSH."""
    terms = CL.clean_artist_terms(tables.artist_terms(spark, data_dir)).withColumn("term", F.lower("term"))
    sets = G.artist_term_sets(terms).filter(F.col("n_terms") >= min_terms)
    pairs = A.similar_sets(sets, "artist_id", "terms", threshold)
    return pairs.select(F.col("key_a").alias("artist_a"), F.col("key_b").alias("artist_b"), "jaccard")


def _training_rows(spark, data_dir) -> DataFrame:
    songs = tables.song_info(spark, data_dir)
    ok = (C.present("song_hotness") & (F.col("song_hotness") >= 0) & (F.col("song_hotness") <= 1)
          & C.negative("loudness") & C.positive("tempo") & C.positive("duration"))
    return CL.distinct_tracks(songs.filter(ok), "song_hotness", *REGRESSORS)


def hotness_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares model of song hotness on loudness, tempo and duration."""
    fit = M.least_squares(_training_rows(spark, data_dir), "song_hotness", REGRESSORS)
    order = ["intercept"] + REGRESSORS + ["r_squared", "rows"]
    return spark.createDataFrame([(t, fit.get(t)) for t in order], "term string, value double")


def hot_song_classifier(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Logistic model of "song hotness at least 0.5" from audio features and artist measures.

    Tracks with every feature present are split 80/20 by a keyed hash of track_id (a
    repeatable split); the model is fitted on the first part and scored on the held-out
    part. Returns held-out metrics and the standardised coefficients.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    songs = tables.song_info(spark, data_dir)
    ok = C.present("song_hotness")
    for f in CLASSIFIER_FEATURES:
        ok = ok & C.present(f)
    rows = (CL.distinct_tracks(songs.filter(ok), "song_hotness", *CLASSIFIER_FEATURES)
            .withColumn("label", (F.col("song_hotness") >= 0.5).cast("double"))
            .withColumn("_u", keyed_uniform("track_id", seed, "split")).persist())
    try:
        train, test = rows.filter(F.col("_u") < 0.8), rows.filter(F.col("_u") >= 0.8)
        model = M.train_classifier(train, CLASSIFIER_FEATURES, "label", seed)
        scored = model.transform(test)
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
        acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
        base = test.agg(F.avg("label")).first()[0]
        counts = (train.count(), test.count())
        lr = model.stages[-1]
        metrics = [("train_rows", float(counts[0])), ("test_rows", float(counts[1])), ("test_auc", auc),
                   ("test_accuracy", acc), ("test_hot_share", base), ("intercept", float(lr.intercept))]
        metrics += [(f"coef_{f}", float(c)) for f, c in zip(CLASSIFIER_FEATURES, lr.coefficients.toArray())]
    finally:
        rows.unpersist()
    return spark.createDataFrame(metrics, "metric string, value double")
