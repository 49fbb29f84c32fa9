"""Building blocks for the plain-SQL statements that state what the jobs return.

The statements run over views named after the catalogue tables (``song_info``,
``cluster_seeds``, ...). NaN is rejected explicitly, since SQL engines order NaN above
every number.
"""

from __future__ import annotations

# SQL validity rule of each clustering feature, as in clusterlab.functions.columns.
VALID_SQL = {
    "loudness": "loudness IS NOT NULL AND NOT isnan(loudness) AND loudness < 0",
    "tempo": "tempo IS NOT NULL AND NOT isnan(tempo) AND tempo > 0",
    "duration": "duration IS NOT NULL AND NOT isnan(duration) AND duration > 0",
    "song_hotness": ("song_hotness IS NOT NULL AND NOT isnan(song_hotness) "
                     "AND artist_hotness IS NOT NULL AND NOT isnan(artist_hotness)"),
}

STRICT_HOTNESS_SQL = ("artist_hotness IS NOT NULL AND NOT isnan(artist_hotness) AND artist_hotness > 0 "
                      "AND artist_hotness <= 1 AND song_hotness IS NOT NULL AND NOT isnan(song_hotness) "
                      "AND song_hotness > 0 AND song_hotness <= 1")


def distinct_tracks_sql(cols: str, where: str = "TRUE") -> str:
    """One row per track_id passing ``where``; copies of a track are identical."""
    return f"SELECT DISTINCT track_id, {cols} FROM song_info WHERE {where}"


def kmeans_1d_sql(feature: str, rounds: int = 11, tol_free: bool = True) -> str:
    """Unrolled 1-D k-means for one feature: rows (cluster_id, centroid, size, rounds)."""
    parts = [f"pts_{feature} AS MATERIALIZED ({distinct_tracks_sql(f'{feature} AS v', VALID_SQL[feature])})",
             f"c0_{feature} AS MATERIALIZED (SELECT cluster_id, x AS c FROM cluster_seeds WHERE feature = '{feature}')"]
    for r in range(1, rounds + 2):
        parts.append(
            f"a{r}_{feature} AS MATERIALIZED (SELECT track_id, v, cluster_id FROM ("
            f"SELECT p.track_id, p.v, c.cluster_id, row_number() OVER (PARTITION BY p.track_id "
            f"ORDER BY abs(p.v - c.c), c.cluster_id DESC) AS rn FROM pts_{feature} p, c{r - 1}_{feature} c) WHERE rn = 1)")
        if r <= rounds:
            parts.append(
                f"c{r}_{feature} AS MATERIALIZED (SELECT s.cluster_id, coalesce(m.c, -1.0) AS c "
                f"FROM c0_{feature} s LEFT JOIN (SELECT cluster_id, avg(v) AS c FROM a{r}_{feature} "
                f"GROUP BY cluster_id) m ON m.cluster_id = s.cluster_id)")
    final = (f"SELECT '{feature}' AS feature, c.cluster_id, c.c AS centroid, "
             f"CAST(coalesce(z.n, 0) AS BIGINT) AS size, {rounds} AS rounds FROM c{rounds}_{feature} c "
             f"LEFT JOIN (SELECT cluster_id, count(*) AS n FROM a{rounds + 1}_{feature} GROUP BY cluster_id) z "
             f"ON z.cluster_id = c.cluster_id")
    return ",\n".join(parts), final
