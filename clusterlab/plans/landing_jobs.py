"""Jobs over the raw landing files: header removal, column lookup by name, ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterlab.functions.columns import DECIMAL_PATTERN
from clusterlab.operators.cleaning import distinct_tracks
from clusterlab.session import work_dir
from clusterlab.sources import landing as L
from clusterlab.sources import tables
from clusterlab.sources.versions import read_latest, write_next


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing lines without blank lines and without any copy of the file header."""
    return L.drop_header_rows(tables.song_lines(spark, data_dir))


DROP_HEADER_ROWS_SQL = """
WITH h AS (SELECT file_name, trim(split_part(line, ';', 1)) AS token FROM song_lines WHERE line_no = 1)
SELECT l.file_name, l.line_no, l.line FROM song_lines l LEFT JOIN h ON h.file_name = l.file_name
WHERE length(trim(l.line)) > 0 AND NOT coalesce(trim(split_part(l.line, ';', 1)) = h.token, false)
"""


def read_loudness_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loudness field of each data line, found by its header name."""
    return L.column_by_header(tables.song_lines(spark, data_dir), "loudness")


_NUMBER_SQL = "CASE WHEN regexp_full_match(trim({x}), '{p}') THEN TRY_CAST(trim({x}) AS DOUBLE) END"

READ_LOUDNESS_COLUMN_SQL = f"""
WITH h AS (SELECT file_name, list_position(list_transform(string_split(line, ';'), lambda x: trim(x)), 'loudness') AS pos
           FROM song_lines WHERE line_no = 1),
d AS (SELECT * FROM song_lines WHERE length(trim(line)) > 0 AND trim(split_part(line, ';', 1)) <> 'track_id')
SELECT d.file_name, d.line_no,
       {_NUMBER_SQL.format(x="string_split(d.line, ';')[h.pos]", p=DECIMAL_PATTERN)} AS loudness
FROM d LEFT JOIN h ON h.file_name = d.file_name
"""


def parse_song_files(spark: SparkSession, data_dir: str):
    """Typed catalogue rows (one per track) and quarantined lines of the landing files."""
    parsed = L.parse_lines(tables.song_lines(spark, data_dir))
    return L.one_row_per_track(L.typed_rows(parsed)), L.quarantine(parsed)


def ingest_song_file(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse landing files into typed rows, set malformed lines aside, and merge both into tables.

    ``out_dir/catalogue`` holds one row per track with the line it came from, and
    ``out_dir/quarantine`` the malformed lines with a reason. Each run writes the next version
    of both. Running again on the same files leaves them unchanged. ``out_dir`` defaults to a
    new folder under the checkpoint folder.
    """
    out_dir = out_dir or work_dir(spark, "ingest")
    rows, bad = parse_song_files(spark, data_dir)
    known, set_aside = read_latest(spark, f"{out_dir}/catalogue"), read_latest(spark, f"{out_dir}/quarantine")
    write_next(bad if set_aside is None else set_aside.unionByName(bad).distinct(), f"{out_dir}/quarantine")
    merged = rows if known is None else L.one_row_per_track(known.unionByName(rows))
    return write_next(merged, f"{out_dir}/catalogue").select(*L.CATALOGUE_COLUMNS)


def refresh_catalogue(songs: DataFrame, delivered: str, out_dir: str | None = None) -> DataFrame:
    """Merge the tracks of delivered text files into the song catalogue.

    A delivered track replaces the whole row of the catalogue. The catalogue starts as ``songs``
    and is kept in versions at ``out_dir/catalogue``, with bad lines at ``out_dir/quarantine``.
    Loading the same files again changes neither.
    """
    spark = songs.sparkSession
    out_dir = out_dir or work_dir(spark, "catalogue")
    parsed = L.parse_lines(L.read_delivered(spark, delivered))
    known, set_aside = read_latest(spark, f"{out_dir}/catalogue"), read_latest(spark, f"{out_dir}/quarantine")
    bad = L.quarantine(parsed)
    write_next((bad if set_aside is None else set_aside.unionByName(bad)).distinct(), f"{out_dir}/quarantine")
    current = distinct_tracks(songs, *[c for c in songs.columns if c != "track_id"]) if known is None else known
    tracks = L.delivered_tracks(parsed)
    return write_next(current.join(tracks, "track_id", "left_anti").unionByName(tracks), f"{out_dir}/catalogue")


def load_artist_files(spark: SparkSession, terms: str, similar: str, out_dir: str | None = None) -> DataFrame:
    """Read delivered artist-tag and similar-artist text files into a table each.

    ``out_dir/terms`` and ``out_dir/similar`` hold each distinct pair with its number of lines,
    as the files now say; lines without a second field go to ``*_quarantine``.
    """
    out_dir = out_dir or work_dir(spark, "artist_files")
    loaded = []
    for source, path in (("terms", terms), ("similar", similar)):
        rows, bad = L.split_values(L.read_delivered(spark, path))
        write_next(bad, f"{out_dir}/{source}_quarantine")
        loaded.append(write_next(rows, f"{out_dir}/{source}").select(F.lit(source).alias("source"), "*"))
    return loaded[0].unionByName(loaded[1])


def _ingest_sql() -> str:
    cols = []
    for name in L.CATALOGUE_COLUMNS:
        field = f"f[{L.POSITIONS[name] + 1}]"
        expr = f"nullif({field}, '')" if name in L.TEXT_FIELDS else _NUMBER_SQL.format(x=field, p=DECIMAL_PATTERN)
        cols.append(f"{expr} AS {name}")
    return f"""
WITH d AS (SELECT file_name, line_no, list_transform(string_split(line, ';'), lambda x: trim(x)) AS f FROM song_lines
           WHERE length(trim(line)) > 0 AND trim(split_part(line, ';', 1)) <> 'track_id'),
t AS (SELECT file_name, line_no, {", ".join(cols)} FROM d WHERE len(f) = {L.FIELDS}),
r AS (SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY file_name, line_no) AS rn FROM t
      WHERE track_id IS NOT NULL)
SELECT {", ".join(L.CATALOGUE_COLUMNS)} FROM r WHERE rn = 1
"""


INGEST_SONG_FILE_SQL = _ingest_sql()
