"""Raw landing files of the catalogue: ``;``-delimited lines with repeated headers.

Lines are read as rows of ``(file_name, line_no, line)``, so the whole parse runs as
column expressions: split, trim, position lookups and number checks, all JVM-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlab.functions.columns import blank_to_null, finite_double, trimmed, whole_number
from clusterlab.sources.tables import SONG_INFO

HEADER_TOKEN = "track_id"
FIELDS = 26
# Field positions (0-based) of a landing line that the catalogue keeps.
POSITIONS = {
    "track_id": 0, "duration": 5, "loudness": 6, "tempo": 7, "artist_id": 16, "artist_name": 17,
    "artist_familiarity": 19, "artist_hotness": 20, "song_hotness": 25,
}
TEXT_FIELDS = ("track_id", "artist_id", "artist_name")
NUMBER_FIELDS = ("duration", "loudness", "tempo", "artist_familiarity", "artist_hotness", "song_hotness")
# The further positions that make up a whole row of the catalogue.
MORE_POSITIONS = {"song_id": 1, "title": 2, "release": 3, "year": 4, "key": 8, "mode": 10, "time_signature": 12,
                  "artist_location": 18}
CATALOGUE_COLUMNS = ("track_id", "artist_id", "artist_name", "duration", "loudness", "tempo",
                     "artist_familiarity", "artist_hotness", "song_hotness")


def read_delivered(spark: SparkSession, path: str) -> DataFrame:
    """Lines of delivered text files as (file_name, line).

    ``path`` holds plain files, or a folder of part files for each, named or ending in ``=`` and
    the name of the file.
    """
    name = F.regexp_extract(F.col("_metadata.file_path"), "([^/=]+)(/part-[^/]*)?$", 1)
    return (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
            .select(name.alias("file_name"), F.col("value").alias("line")))


def fields(line: str = "line"):
    """The line split on ``;`` (no quote handling), every field trimmed."""
    return F.transform(F.split(F.col(line), ";"), trimmed)


def first_field(line: str = "line"):
    return trimmed(F.get(F.split(F.col(line), ";"), 0))


def is_blank(line: str = "line"):
    return F.length(trimmed(line)) == 0


def file_headers(lines: DataFrame) -> DataFrame:
    """Per file, the fields of its first line."""
    return lines.filter(F.col("line_no") == 1).select("file_name", fields().alias("header"))


def drop_header_rows(lines: DataFrame) -> DataFrame:
    """Lines that are neither blank nor a copy of their file's header; unchanged."""
    tokens = file_headers(lines).select("file_name", F.get("header", 0).alias("_token"))
    j = lines.join(tokens, "file_name", "left")
    is_header = F.coalesce(first_field() == F.col("_token"), F.lit(False))
    return j.filter(~is_blank() & ~is_header).select("file_name", "line_no", "line")


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not blank and whose first field is not the header token."""
    return lines.filter(~is_blank() & (first_field() != F.lit(HEADER_TOKEN)))


def column_by_header(lines: DataFrame, name: str) -> DataFrame:
    """The value of the field named ``name`` in each file's header, per data line.

    A value that is not a finite decimal number (NA, nan, junk, or a short line) is NULL.
    """
    pos = file_headers(lines).select("file_name", F.array_position("header", name).alias("_pos"))
    j = data_lines(lines).join(pos, "file_name", "left")
    value = F.when(F.col("_pos") > 0, finite_double(F.get(fields(), (F.col("_pos") - 1).cast("int"))))
    return j.select("file_name", "line_no", value.alias(name))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split data lines into fields; adds the ``fields`` array and its size, ``n_fields``."""
    return data_lines(lines).withColumn("fields", fields()).withColumn("n_fields", F.size("fields"))


def typed_rows(parsed: DataFrame) -> DataFrame:
    """Typed catalogue columns from well-formed lines (exactly ``FIELDS`` fields)."""
    cols = []
    for name in CATALOGUE_COLUMNS:
        raw = F.get("fields", POSITIONS[name])
        cols.append((blank_to_null(raw) if name in TEXT_FIELDS else finite_double(raw)).alias(name))
    return parsed.filter(F.col("n_fields") == FIELDS).select("file_name", "line_no", *cols)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Malformed lines with the reason they were set aside."""
    wrong = F.col("n_fields") != FIELDS
    missing = blank_to_null(F.get("fields", 0)).isNull()
    reason = (F.when(wrong, F.concat(F.lit(f"expected {FIELDS} fields, found "), F.col("n_fields").cast("string")))
              .otherwise(F.lit("missing track_id")))
    return parsed.filter(wrong | missing).withColumn("reason", reason).drop("fields", "n_fields")


def one_row_per_track(typed: DataFrame) -> DataFrame:
    """One row per track_id; the line with the lowest (file_name, line_no) wins.

    The choice is a per-key ``min_by`` aggregate, combined map-side, so repeated lines of
    a track never gather in one task.
    """
    others = [c for c in typed.columns if c != "track_id"]
    best = typed.filter(F.col("track_id").isNotNull()).groupBy("track_id").agg(
        F.min_by(F.struct(*others), F.struct("file_name", "line_no")).alias("v"))
    return best.select("track_id", *[F.col(f"v.{c}").alias(c) for c in others])


def delivered_tracks(parsed: DataFrame) -> DataFrame:
    """Whole catalogue rows, one per track; the last file wins, then the greatest line."""
    columns = []
    for field in SONG_INFO.fields:
        raw = F.get("fields", {**POSITIONS, **MORE_POSITIONS}[field.name])
        kind = field.dataType.typeName()
        value = {"string": blank_to_null, "double": finite_double, "integer": whole_number}[kind](raw)
        columns.append((F.nullif(value, F.lit("NA")) if field.name == "artist_location" else value).alias(field.name))
    rows = parsed.filter(F.col("n_fields") == FIELDS).select("file_name", "line", F.struct(*columns).alias("row"))
    return (rows.filter(F.col("row.track_id").isNotNull()).groupBy("row.track_id")
            .agg(F.max_by("row", F.struct("file_name", "line")).alias("row")).select("row.*"))


def split_values(lines: DataFrame, header: str = "artist_id") -> tuple[DataFrame, DataFrame]:
    """(artist_id, value) with the number of lines that hold it, and the lines without a value."""
    parts = F.split("line", ";")
    rows = lines.select("file_name", "line", trimmed(F.get(parts, 0)).alias("artist_id"),
                        trimmed(F.get(parts, 1)).alias("value")).filter(F.col("artist_id") != header)
    empty = F.coalesce(F.length("value"), F.lit(0)) == 0
    counted = rows.filter(~empty).groupBy("artist_id", "value").agg(F.count(F.lit(1)).alias("lines"))
    return counted, rows.filter(empty).select("file_name", "line", F.lit("no second field").alias("reason"))
