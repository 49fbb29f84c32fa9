"""Approximate statistics: quantile sketches, distinct-count sketches and MinHash search.

All of them are mergeable per-partition summaries (Greenwald-Khanna quantiles,
theta-sketch counts, MinHash signatures), so their cost is one pass with map-side
combining and their state does not grow with the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterlab.functions.columns import shared_count, union_count

SKETCH_WORDS = 4


def grouped_quantiles(points: DataFrame, group_col: str, value_col: str, probs: list[float],
                      accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group: rank error at most ``n / accuracy``."""
    q = F.percentile_approx(value_col, [float(p) for p in probs], accuracy)
    wide = points.groupBy(group_col).agg(q.alias("_qs"))
    entries = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("q"), F.col("_qs").alias("value"))
    return wide.select(group_col, F.explode(entries).alias("e")).select(group_col, "e.q", "e.value")


def distinct_counts(pairs: DataFrame, group_col: str, item_col: str, log_entries: int = 14) -> DataFrame:
    """Estimated distinct items per group, in one pass.

    A theta sketch keeps up to ``2**log_entries`` hashes per group. Its count is exact until
    then, and within about 1 % beyond (one standard error).
    """
    sketches = pairs.groupBy(group_col).agg(F.theta_sketch_agg(item_col, log_entries).alias("_sketch"))
    return sketches.select(group_col, F.theta_sketch_estimate("_sketch").cast("bigint").alias("count"))


def _hasher(salt: int):
    def h(element):
        return F.xxhash64(F.lit(salt), element)
    return h


def minhash_signatures(sets: DataFrame, set_col: str, num_hashes: int, seed: int = 17) -> DataFrame:
    """MinHash signature of each set: for hash i, the smallest ``xxhash64(seed_i, element)``."""
    sigs = [F.array_min(F.transform(set_col, _hasher(seed * 1000003 + i))) for i in range(num_hashes)]
    return sets.withColumn("_sig", F.array(*sigs))


def set_sketch(set_col: str) -> list[Column]:
    """The elements of a set hashed onto ``64 * SKETCH_WORDS`` bits, as longs.

    The bits of two sets differ in at most as many places as there are elements in only one of them.
    """
    places = F.transform(set_col, lambda e: F.pmod(F.xxhash64(e), F.lit(64 * SKETCH_WORDS)).cast("int"))

    def word(i: int) -> Column:
        return F.aggregate(F.filter(places, lambda p: F.floor(p / 64) == i), F.lit(0).cast("long"),
                           lambda bits, p: bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), p % 64)))

    return [word(i) for i in range(SKETCH_WORDS)]


def candidate_pairs(uniq: DataFrame, id_col: str, set_col: str, threshold: float, bands: int = 10,
                    rows: int = 5, seed: int = 17) -> DataFrame:
    """Pairs ``(sa, sb)`` of ids of distinct sets that may have Jaccard similarity ``threshold``.

    Both sets' MinHash signatures agree in a band. Sets of a band meet only if their sizes are near
    enough, and the join itself drops those whose sketches differ in more elements than the
    threshold allows: the many sets that share just a band, often by one frequent element, never
    leave the join.
    """
    sig = minhash_signatures(uniq, set_col, bands * rows, seed)
    band_keys = [F.struct(F.lit(b).alias("band"),
                          F.xxhash64(*[F.col("_sig")[b * rows + r] for r in range(rows)]).alias("h"))
                 for b in range(bands)]
    # Sizes in one class differ by less than a factor of 1 / threshold, so similar sets are in one class or in adjacent ones.
    factor = 1 / min(max(threshold, 1e-6), 1 - 1e-6)
    size_class = F.floor(F.log(F.greatest(F.size(set_col), F.lit(1))) / math.log(factor) + 1e-9)
    bits = [f"w{i}" for i in range(SKETCH_WORDS)]
    buckets = (sig.select(F.col(id_col).alias("id"), F.size(set_col).alias("n"), size_class.alias("class"), F.array(*band_keys).alias("bks"),
                          *[w.alias(name) for name, w in zip(bits, set_sketch(set_col))])
               .select("id", "n", "class", *bits, F.explode("bks").alias("bk")))
    a = buckets.select("bk.band", "bk.h", "class", *[F.col(c).alias(f"{c}_a") for c in ["id", "n", *bits]])
    b = buckets.select("bk.band", "bk.h", F.explode(F.array(F.col("class"), F.col("class") - 1)).alias("class"),
                       F.col("class").alias("own"), *[F.col(c).alias(f"{c}_b") for c in ["id", "n", *bits]])
    differing = sum((F.bit_count(F.col(f"{w}_a").bitwiseXOR(F.col(f"{w}_b"))) for w in bits), F.lit(0))
    allowed = (F.col("n_a") + F.col("n_b")) * ((1 - threshold) / (1 + threshold)) + 1e-6
    return (a.join(b, ["band", "h", "class"])
            .filter(((F.col("own") > F.col("class")) | (F.col("id_a") < F.col("id_b"))) & (differing <= allowed))
            .select(F.col("id_a").alias("sa"), F.col("id_b").alias("sb")).distinct())


def similar_sets(sets: DataFrame, key_col: str, set_col: str, threshold: float, bands: int = 10,
                 rows: int = 5, seed: int = 17) -> DataFrame:
    """Pairs of keys whose sets have Jaccard similarity at least ``threshold``.

    Locality-sensitive hashing: equal sets are grouped first, each distinct set gets a
    MinHash signature cut into ``bands`` bands of ``rows`` values, and two sets become
    candidates when any band matches. Candidates are verified with their exact Jaccard
    similarity, so every returned pair is truly similar; a pair with similarity ``s`` is
    missed with probability ``(1 - s**rows)**bands``. Returns ``(key_a, key_b, jaccard)``
    with ``key_a < key_b``.
    """
    keyed = sets.select(key_col, set_col, F.xxhash64(F.concat_ws("\u0001", set_col)).alias("_sid"))
    uniq = keyed.groupBy("_sid").agg(F.first(set_col).alias(set_col))
    cand = candidate_pairs(uniq, "_sid", set_col, threshold, bands, rows, seed)
    sa = uniq.select(F.col("_sid").alias("sa"), F.col(set_col).alias("set_a"))
    sb = uniq.select(F.col("_sid").alias("sb"), F.col(set_col).alias("set_b"))
    scored = (cand.join(sa, "sa").join(sb, "sb")
              .select("sa", "sb", (shared_count("set_a", "set_b") / union_count("set_a", "set_b")).alias("jaccard"))
              .filter(F.col("jaccard") >= threshold))
    same = uniq.select(F.col("_sid").alias("sa"), F.col("_sid").alias("sb"), F.lit(1.0).alias("jaccard"))
    ka = keyed.select(F.col(key_col).alias("ka"), F.col("_sid").alias("sa"))
    kb = keyed.select(F.col(key_col).alias("kb"), F.col("_sid").alias("sb"))
    # Keys of equal sets meet in both orders, those of different sets in one.
    return (scored.unionByName(same).join(ka, "sa").join(kb, "sb")
            .filter((F.col("ka") < F.col("kb")) | ((F.col("sa") != F.col("sb")) & (F.col("ka") > F.col("kb"))))
            .select(F.least("ka", "kb").alias("key_a"), F.greatest("ka", "kb").alias("key_b"), "jaccard").distinct())
