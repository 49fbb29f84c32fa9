"""Prepare a corpus for training: known languages, no near copies, no repeated passages, packed.

Each stage takes the documents its predecessor kept. They are written between stages, so a stage
can be run again by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clusterlab.llm import language_id, packing, repeats, simhash
from clusterlab.session import reliable_checkpoint, work_dir


def set_aside(docs: DataFrame) -> DataFrame:
    """Documents with all but id and text in one column, safe from operators that add columns."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")]).alias("_others"))


def restored(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, some of them changed."""
    own = {c: F.col(c) if c in ("doc_id", "text") else F.col("_others")[c] for c in docs.columns}
    return rows.select(*[value.alias(name) for name, value in (own | changed).items()])


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in one of the languages of the labelled ones; null and letterless texts go."""
    model = language_id.fit(docs, "text", "lang", "doc_id")
    return restored(language_id.identify(set_aside(docs), "text", model).where(~F.col("rejected")), docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    A null id comes after all others. Of rows that repeat the kept id and text, one stays.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"))
    rows = docs.withColumn("_row", row)
    kept = simhash.near_duplicates(rows, "text", "_row").select(F.col("component_id").alias("_row")).distinct()
    number = F.row_number().over(Window.partitionBy("_row").orderBy("text"))
    return rows.join(kept, "_row", "left_semi").withColumn("_copy", number).where(F.col("_copy") == 1).select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages of earlier documents out of each text; documents with nothing left go.

    A character that is cut in half by the end of a passage goes with it.
    """
    found = repeats.find_repeats(set_aside(docs), "text", "doc_id", whole_characters=True)
    whole = F.size("spans") == 0
    text = F.when(whole, F.col("text")).otherwise(F.col("kept").cast("string"))
    return restored(found.where(whole | (F.length(text) > 0)), docs, text=text,
                    n_chars=F.length(text).cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each piece of a document in the training sequences.

    Executors still hold what earlier stages left in their heaps, so fewer words are remembered.
    """
    pieces = packing.token_pieces(docs, "text", "doc_id", packing.read_tokenizer(), remembered=250_000)
    return packing.pack(reliable_checkpoint(pieces), ["doc_id", "start"])


STAGES = [("language", known_languages), ("near_duplicates", one_of_each), ("repeats", without_repeats), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
