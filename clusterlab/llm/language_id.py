"""Language identification by nearest centroid over letter trigrams.

A text becomes a normalised TF-IDF vector of hashed byte trigrams. Each language keeps several
centroids, found by clustering a bounded sample of its labelled texts; document frequencies are
counted over all labelled texts. A text gets the language of the centroid with the largest
cosine, and is flagged as rejected when it lies farther from it than that language's own texts
of similar length do, or has no letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlab.llm import common

BINS = 8192
UNKNOWN = "und"
LENGTHS = BINS.bit_length()  # classes of length: each spans a doubling of the distinct trigrams
# ASCII letters in lower case and bytes of other characters stand for themselves, the rest is a gap.
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)


def trigram_counts(texts: list[bytes]) -> np.ndarray:
    """Counts of hashed trigrams, one row per text; each text is read between two gaps."""
    data = _FOLD[np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)].astype(np.uint32)
    codes = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    lengths = np.array([len(t) for t in texts])
    owner = np.repeat(np.arange(len(texts), dtype=np.int64), lengths + 1)[:len(codes)]
    middle_gap = data[1:-1] == 32  # trigrams around a gap would only join neighbouring words
    bins = (codes * np.uint32(2654435761)) >> np.uint32(19)
    keep = ~middle_gap
    return np.bincount(owner[keep] * BINS + bins[keep], minlength=len(texts) * BINS).reshape(len(texts), BINS)


def vectors(texts: list[bytes], idf: np.ndarray) -> np.ndarray:
    """Unit TF-IDF vectors, or zero where a text has no letters."""
    weighted = np.log1p(trigram_counts(texts)).astype(np.float32) * idf
    norm = np.linalg.norm(weighted, axis=1, keepdims=True)
    return weighted / np.where(norm == 0, 1, norm)


def length_class(points: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum((points > 0).sum(axis=1), 1)).astype(int)


def reach_by_length(cosines: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The least cosine at which a text still belongs to a language, for each class of length.

    It lies somewhat below that of the least similar hundredth of the language's own texts in the
    class. Classes without texts follow the next shorter one; below the shortest, the limit falls
    with the root of the length, as the cosine of a part of a text does.
    """
    reach = np.zeros(LENGTHS)
    seen = np.unique(lengths)
    for i in range(seen[0], LENGTHS):
        reach[i] = 0.85 * np.quantile(cosines[lengths == i], 0.01) if i in seen else reach[i - 1]
    reach[:seen[0]] = reach[seen[0]] * 0.5 ** (np.arange(seen[0], 0, -1) / 2)
    return reach


def has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode("utf-8", "ignore")))


@dataclass
class LanguageModel:
    """``centroids[i]`` belongs to ``languages[i]`` and reaches down to cosine ``reach[i, length class]``."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    reach: np.ndarray

    def predict(self, texts: list[bytes]) -> tuple[list[str], list[float], list[bool]]:
        names, scores, rejected = [], [], []
        for a, b in common.runs_by_size([len(t) for t in texts], 1 << 20, 128):
            part = texts[a:b]
            points = vectors(part, self.idf)
            near = points @ self.centroids.T if self.languages else np.zeros((b - a, 1))
            best = near.argmax(axis=1)
            for text, i, score, length in zip(part, best, near.max(axis=1), length_class(points), strict=True):
                known = bool(self.languages) and has_letter(text)
                names.append(self.languages[i] if known else UNKNOWN)
                scores.append(min(1.0, max(0.0, float(score))) if known else 0.0)
                rejected.append(not known or bool(score < self.reach[i, length]))
        return names, scores, rejected


def cluster(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means from evenly spaced points; returns the unit centroids that hold a hundredth of them or more."""
    centres = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)]
    for _ in range(rounds):
        owner = (points @ centres.T).argmax(axis=1)
        sums = np.stack([points[owner == i].sum(axis=0) for i in range(len(centres))])
        norm = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norm > 0, sums / np.where(norm == 0, 1, norm), centres).astype(np.float32)
    # A few texts labelled with the wrong language gather around a centroid of their own.
    members = np.bincount((points @ centres.T).argmax(axis=1), minlength=len(centres))
    return centres[members >= 0.01 * len(points)]


def fit(labelled: DataFrame, text: str, language: str, row_id: str, centroids: int = 6, sample: int = 1500) -> LanguageModel:
    """Learn from rows with a text and a language.

    Document frequencies come from every row. The centroids of a language come from about
    ``sample`` of its rows, chosen by a hash of their id.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("language"), F.col(row_id).alias("id")).dropna(
        subset=["text", "language"])

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common.free_kept()
        total = np.zeros(BINS, np.int64)
        for batch in batches:
            for texts in common.text_runs(batch.column(0), 1 << 20, 128):
                total += (trigram_counts(texts) > 0).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BINS)), pa.array(total)], ["bin", "docs"])

    found = (rows.select("text").mapInArrow(frequencies, "bin long, docs long")
             .groupBy("bin").agg(F.sum("docs").alias("docs")).collect())
    counts = np.zeros(BINS)
    for row in found:
        counts[row["bin"]] = row["docs"]
    sizes = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}
    idf = np.log((1 + sum(sizes.values())) / (1 + counts)).astype(np.float32) + 1
    if not sizes:
        return LanguageModel(idf, [], np.zeros((0, BINS), np.float32), np.zeros((0, LENGTHS)))

    share = F.coalesce(*[F.when(F.col("language") == name, F.lit(min(1.0, sample / n))) for name, n in sizes.items()])
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / F.lit(float(1 << 30))

    def centres(group: pa.Table) -> pa.Table:
        texts = common.utf8(group["text"].combine_chunks())
        points = np.concatenate([vectors(texts[a:b], idf) for a, b in
                                 common.runs_by_size([len(t) for t in texts], 1 << 20, 128)])
        points = points[np.linalg.norm(points, axis=1) > 0]
        if not len(points):
            return pa.table({"language": pa.array([], pa.string()), "centre": pa.array([], pa.binary()), "reach": pa.array([], pa.list_(pa.float64()))})
        found = cluster(points, centroids)
        reach = reach_by_length((points @ found.T).max(axis=1), length_class(points)).tolist()
        return pa.table({"language": pa.array([group["language"][0].as_py()] * len(found), pa.string()),
                         "centre": pa.array([c.astype(np.float32).tobytes() for c in found], pa.binary()),
                         "reach": pa.array([reach] * len(found), pa.list_(pa.float64()))})

    learned = (rows.where(draw < share).groupBy("language").applyInArrow(centres, "language string, centre binary, reach array<double>")
               .orderBy("language", "centre").collect())
    return LanguageModel(idf, [r["language"] for r in learned],
                         np.array([np.frombuffer(r["centre"], np.float32) for r in learned]).reshape(-1, BINS),
                         np.array([r["reach"] for r in learned]).reshape(-1, LENGTHS))


def identify(df: DataFrame, text: str, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected`` to every row.

    Null, empty and letterless texts are ``und``, score 0, rejected. Columns already named
    like the new ones are replaced.
    """
    base = df.drop("lang_pred", "score", "rejected")
    schema = common.schema_with(base, "lang_pred string, score double, rejected boolean")
    shared = base.sparkSession.sparkContext.broadcast(model)  # a fixed number of centroids a language
    at = base.columns.index(text)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common.free_kept()
        for batch in batches:
            found = [shared.value.predict(texts) for texts in common.text_runs(batch.column(at), 1 << 20, 128)]
            names, scores, rejected = ([x for part in found for x in part[i]] for i in range(3))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
                schema.names)

    return base.mapInArrow(label, schema)


def held_out(row_id: str) -> Column:
    """A third of the rows, by checksum of the id, kept out of training."""
    return F.coalesce(F.crc32(F.col(row_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled two thirds."""
    docs = common.table(spark, data_dir, "documents")
    model = fit(docs.where(~held_out("doc_id")), "text", "lang", "doc_id")
    return (identify(docs.select("doc_id", "text", held_out("doc_id").alias("held_out")), "text", model)
            .select("doc_id", "held_out", "lang_pred", "score", "rejected"))
