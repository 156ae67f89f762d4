"""Playlist and catalog jobs.

Playlists land as raw API responses (possibly twice); the catalog lands as
repeated fetches of artists, albums and tracks.  These jobs flatten,
deduplicate, compare and enrich them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from chartpulse.operators import catalog as cat_ops
from chartpulse.operators import playlists as pl
from chartpulse.session import work_dir
from chartpulse.sources import files, tables

logger = logging.getLogger(__name__)

# The latest fetch of every catalog id (whole row), with its number of fetches.
LATEST_CATALOG_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, count(*) OVER (PARTITION BY id) AS fetches,
         row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, kind DESC NULLS LAST,
                            name DESC NULLS LAST, popularity DESC NULLS LAST,
                            followers DESC NULLS LAST, release_date DESC NULLS LAST) AS rn
  FROM catalog_entries) WHERE rn = 1
"""

# One row per item of every distinct snapshot, with its 0-based position.
PLAYLIST_ITEMS_SQL = """
WITH s AS (SELECT DISTINCT ON (snapshot_id) * FROM playlist_snapshots),
i AS (SELECT snapshot_id, playlist_id, fetched_at, tracks.items AS items,
             unnest(range(len(tracks.items))) AS position FROM s)
SELECT snapshot_id, playlist_id, fetched_at, CAST(position AS INTEGER) AS position,
       items[position + 1] AS item FROM i
"""

EXPORT_COLUMNS = ("snapshot_id", "position", "added_at", "added_by", "is_local",
                  "primary_color", "track")


def _items(spark: SparkSession, base_dir: str) -> DataFrame:
    return pl.playlist_items(tables.playlist_snapshots(spark, base_dir))


def primary_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per playlist item with a track: its title and first listed artist."""
    return pl.primary_artists(_items(spark, base_dir))


PRIMARY_ARTISTS_SQL = f"""
WITH items AS ({PLAYLIST_ITEMS_SQL})
SELECT snapshot_id, position, item.track.name AS track, item.track.artists[1].name AS artist
FROM items WHERE item.track IS NOT NULL
"""


def playlist_track_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles of each playlist's latest snapshot in playlist order."""
    latest = pl.latest_snapshots(tables.playlist_snapshots(spark, base_dir))
    return pl.track_names(pl.playlist_items(latest))


PLAYLIST_TRACK_NAMES_SQL = f"""
WITH latest AS (SELECT arg_max(snapshot_id, (fetched_at, snapshot_id)) AS snapshot_id
                FROM playlist_snapshots GROUP BY playlist_id),
items AS ({PLAYLIST_ITEMS_SQL})
SELECT playlist_id, snapshot_id, position, item.track.name AS track
FROM items WHERE snapshot_id IN (SELECT snapshot_id FROM latest)
"""


def catalog_search(spark: SparkSession, base_dir: str, kind: str = "artist",
                   terms=("ra",), op: str | None = "NOT", other: str | None = "genre:pop") -> DataFrame:
    """Search current catalog records of one kind by text and field terms."""
    return cat_ops.search_catalog(tables.catalog_entries(spark, base_dir), list(terms), op, other, kind)


CATALOG_SEARCH_SQL = f"""
WITH cur AS ({LATEST_CATALOG_SQL})
SELECT id, kind, name FROM cur
WHERE kind = 'artist' AND coalesce(contains(lower(name), 'ra'), false)
  AND NOT coalesce(list_contains(list_transform(genres, lambda g: lower(g)), 'pop'), false)
"""


def catalog_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each playlist item's artists enriched with their current catalog record."""
    return cat_ops.lookup_artists(_items(spark, base_dir), tables.catalog_entries(spark, base_dir))


CATALOG_LOOKUP_SQL = f"""
WITH items AS ({PLAYLIST_ITEMS_SQL}),
t AS (SELECT snapshot_id, position, item.track.artists AS arts FROM items WHERE item.track IS NOT NULL),
a AS (SELECT snapshot_id, position, arts,
             unnest(CASE WHEN coalesce(len(arts), 0) = 0 THEN [NULL::BIGINT]
                         ELSE range(len(arts)) END) AS ap FROM t),
c AS (SELECT * FROM ({LATEST_CATALOG_SQL.replace("FROM catalog_entries", "FROM catalog_entries WHERE kind = 'artist'")}))
SELECT snapshot_id, position, CAST(ap AS INTEGER) AS artist_pos, arts[ap + 1].id AS artist_id,
       arts[ap + 1].name AS artist_name, c.name AS catalog_name, c.followers, c.popularity, c.genres
FROM a LEFT JOIN c ON c.id = arts[ap + 1].id
"""


def catalog_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current record per catalog id and how often it was fetched."""
    return cat_ops.latest_records(tables.catalog_entries(spark, base_dir))


CATALOG_LATEST_SQL = f"""
SELECT id, kind, name, popularity, followers, release_date, genres, fetched_at, fetches
FROM ({LATEST_CATALOG_SQL})
"""


def playlist_track_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Track ids added or removed between consecutive snapshots of a playlist."""
    return pl.track_changes(tables.playlist_snapshots(spark, base_dir))


PLAYLIST_TRACK_CHANGES_SQL = f"""
WITH o AS (SELECT playlist_id, snapshot_id,
                  lag(snapshot_id) OVER (PARTITION BY playlist_id ORDER BY fetched_at, snapshot_id)
                    AS prev_snapshot_id
           FROM (SELECT DISTINCT playlist_id, snapshot_id, fetched_at FROM playlist_snapshots)),
sets AS (SELECT DISTINCT snapshot_id, item.track.id AS track_id FROM ({PLAYLIST_ITEMS_SQL})
         WHERE item.track.id IS NOT NULL)
SELECT o.playlist_id, o.snapshot_id, o.prev_snapshot_id, n.track_id, 'added' AS change
FROM o JOIN sets n ON n.snapshot_id = o.snapshot_id
WHERE o.prev_snapshot_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM sets p WHERE p.snapshot_id = o.prev_snapshot_id AND p.track_id = n.track_id)
UNION ALL
SELECT o.playlist_id, o.snapshot_id, o.prev_snapshot_id, p.track_id, 'removed' AS change
FROM o JOIN sets p ON p.snapshot_id = o.prev_snapshot_id
WHERE NOT EXISTS (
  SELECT 1 FROM sets n WHERE n.snapshot_id = o.snapshot_id AND n.track_id = p.track_id)
"""


def album_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every playlist item with a track, with its album's current catalog record."""
    return cat_ops.lookup_albums(_items(spark, base_dir), tables.catalog_entries(spark, base_dir))


ALBUM_LOOKUP_SQL = f"""
WITH items AS ({PLAYLIST_ITEMS_SQL}), cur AS ({LATEST_CATALOG_SQL})
SELECT snapshot_id, position, item.track.album.id AS album_id, item.track.album.name AS album_name,
       c.name AS catalog_name, c.release_date, c.popularity
FROM items LEFT JOIN (SELECT * FROM cur WHERE kind = 'album') c ON c.id = item.track.album.id
WHERE item.track IS NOT NULL
"""


def playlist_items_csv_export(spark: SparkSession, base_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Export every playlist item as header CSV (nested fields as JSON text)
    and return the export read back, every field a string."""
    path = f"{out_dir or work_dir(spark, 'playlist_export')}/items_csv"
    files.write_csv_export(pl.export_rows(_items(spark, base_dir)), path)
    return files.read_csv_export(spark, path, EXPORT_COLUMNS)


def ingested_item_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many snapshots and items were received, and how many landed twice."""
    return pl.ingest_counts(tables.playlist_snapshots(spark, base_dir))


INGESTED_ITEM_COUNT_SQL = """
WITH per AS (SELECT snapshot_id, count(*) AS copies,
                    max(coalesce(len(tracks.items), 0)) AS items,
                    max(coalesce(len(list_filter(tracks.items, lambda x: x.track IS NULL)), 0)) AS nulls
             FROM playlist_snapshots GROUP BY snapshot_id)
SELECT count(*) AS snapshots, CAST(coalesce(sum(items), 0) AS BIGINT) AS items,
       CAST(coalesce(sum(nulls), 0) AS BIGINT) AS null_tracks,
       count(*) FILTER (WHERE copies > 1) AS landed_twice
FROM per
"""


def playlist_landing(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Flatten landed playlist responses into the chart-items store.

    Snapshots already in the store are skipped, so landing the same
    responses again appends nothing.  Returns the flattened items of this
    landing and logs how many were stored."""
    store = f"{store_dir or work_dir(spark, 'playlist_landing')}/chart_items"
    flat, stored = land_playlists(spark, tables.playlist_snapshots(spark, base_dir), store)
    logger.info("stored %d playlist items", stored)
    return flat


PLAYLIST_LANDING_SQL = rf"""
WITH items AS ({PLAYLIST_ITEMS_SQL})
SELECT snapshot_id, playlist_id, fetched_at, position,
       TRY_CAST(CASE WHEN regexp_matches(item.added_at, '^\d{{4}}-\d{{2}}-\d{{2}}$')
                     THEN item.added_at || 'T00:00:00Z'
                     WHEN regexp_matches(item.added_at, 'T\d{{2}}:\d{{2}}(:\d{{2}}(\.\d+)?)?$')
                     THEN item.added_at || 'Z'
                     ELSE item.added_at END AS TIMESTAMPTZ) AS added_at,
       item.added_by.id AS added_by, item.track.id AS track_id, item.track.name AS track_name,
       item.track.album.id AS album_id,
       list_transform(item.track.artists, lambda a: a.name)[1] AS first_artist,
       list_transform(item.track.artists, lambda a: a.name) AS artist_names,
       item.track.popularity AS popularity, item.track.duration_ms AS duration_ms,
       item.track.explicit AS explicit, item.is_local AS is_local, item.track.type AS item_type
FROM items
"""


def land_playlists(spark: SparkSession, snapshots: DataFrame, store_path: str) -> tuple[DataFrame, int]:
    """Land snapshots into the items store; return the flattened rows and how
    many rows were appended (0 for snapshots landed before)."""
    flat = pl.flatten_items(pl.playlist_items(snapshots))
    return flat, files.append_new(flat, store_path, ["snapshot_id"])


def playlist_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every playlist, ten tracks that others list together with its own."""
    return pl.suggest_tracks(tables.playlist_snapshots(spark, base_dir))


PLAYLIST_SUGGESTIONS_SQL = f"""
WITH s AS (SELECT DISTINCT snapshot_id, playlist_id, fetched_at FROM playlist_snapshots),
i AS (SELECT DISTINCT snapshot_id, playlist_id, item.track.id AS track_id FROM ({PLAYLIST_ITEMS_SQL}) WHERE item.track.id IS NOT NULL),
own AS (SELECT playlist_id AS p, track_id FROM i
        WHERE snapshot_id IN (SELECT arg_max(snapshot_id, (fetched_at, snapshot_id)) FROM s GROUP BY playlist_id)),
o AS (SELECT p, snapshot_id, count(*) AS n FROM own JOIN i USING (track_id) WHERE p <> playlist_id GROUP BY ALL),
c AS (SELECT p, track_id, CAST(sum(n) AS BIGINT) AS score FROM o JOIN i USING (snapshot_id)
      WHERE (p, track_id) NOT IN (SELECT (p, track_id) FROM own) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY p ORDER BY score DESC, track_id) AS pos FROM c)
SELECT p AS playlist_id, CAST(pos AS INT) AS pos, r.track_id, score, count(DISTINCT i.playlist_id) AS playlists
FROM r JOIN i ON i.track_id = r.track_id AND i.playlist_id <> p WHERE pos <= 10 GROUP BY ALL
"""
