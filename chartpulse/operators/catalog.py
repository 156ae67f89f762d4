"""The music catalog: current records, search and lookups.

The catalog is landed as repeated API fetches, so the current record of an
id is the one with the latest ``fetched_at``.  ``max_by`` keeps that record
in a partial + final aggregate, without sorting whole groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_records(catalog: DataFrame, kind: str | None = None) -> DataFrame:
    """One row per id: the latest fetch, all columns, plus ``fetches``.

    With ``kind`` only records of that kind are considered.  Applying the
    merge to its own output changes nothing but ``fetches``."""
    rows = catalog if kind is None else catalog.filter(F.col("kind") == kind)
    cols = [c for c in catalog.columns if c != "fetches"]
    # The greatest struct led by fetched_at is the latest fetch; the other
    # fields only break ties between differing rows fetched at the same time.
    ordered = ["fetched_at"] + [c for c in cols if c != "fetched_at"]
    agg = rows.groupBy("id").agg(
        F.max(F.struct(*ordered)).alias("_rec"),
        F.count(F.lit(1)).alias("fetches"))
    return agg.select(*[F.col(f"_rec.{c}").alias(c) for c in cols], "fetches")


def _term_condition(term: str) -> Column:
    """One search term: ``genre:X`` (an element of genres, ignoring case),
    ``year:Y`` (release_date starts with Y) or free text contained in the
    name (both lower-cased).  Never null."""
    field, _, value = term.partition(":")
    if value and field.lower() == "genre":
        cond = F.exists("genres", lambda g: F.lower(g) == F.lower(F.lit(value)))
    elif value and field.lower() == "year":
        cond = F.col("release_date").startswith(value)
    else:
        cond = F.lower(F.col("name")).contains(F.lower(F.lit(term)))
    return F.coalesce(cond, F.lit(False))


def search_catalog(catalog: DataFrame, terms: Sequence[str] | str,
                   op: str | None = None, other: str | None = None,
                   kind: str = "artist") -> DataFrame:
    """Search one kind of entity among the current catalog records.

    All ``terms`` must match.  ``op`` ``OR`` (any case) adds the records
    matching ``other``; ``NOT`` removes them; any other operator is ignored.
    """
    if isinstance(terms, str):
        terms = [terms]
    current = latest_records(catalog).filter(F.col("kind") == kind)
    matches = reduce(and_, map(_term_condition, terms), F.lit(True))
    combine = {"or": lambda extra: matches | extra, "not": lambda extra: matches & ~extra}.get((op or "").lower())
    if combine and other is not None:
        matches = combine(_term_condition(other))
    return current.filter(matches).select("id", "kind", "name")


def lookup_albums(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach the current album record to every item with a track; a failed
    lookup leaves the catalog fields null (left join, no item dropped)."""
    albums = (items.filter(F.col("item.track").isNotNull())
              .select("snapshot_id", "position", F.col("item.track.album.id").alias("album_id"),
                      F.col("item.track.album.name").alias("album_name"))
              .dropDuplicates(["snapshot_id", "position"]))
    current = latest_records(catalog, kind="album").select(
        F.col("id").alias("album_id"), F.col("name").alias("catalog_name"), "popularity",
        "release_date")
    return albums.join(current, "album_id", "left").select(
        "snapshot_id", "position", "album_id", "album_name", "catalog_name", "release_date", "popularity")


def lookup_artists(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach the current artist record to every artist of every item.

    ``items`` has ``snapshot_id, position, item`` (see
    ``operators.playlists.playlist_items``).  Items without a track are
    skipped; an item with no artists keeps one row with null artist fields.
    The lookup is a left join, so no item row is ever dropped.
    """
    arts = (items.filter(F.col("item.track").isNotNull())
            .select("snapshot_id", "position",
                    F.posexplode_outer("item.track.artists").alias("artist_pos", "a"))
            .select("snapshot_id", "position", "artist_pos",
                    F.col("a.id").alias("artist_id"), F.col("a.name").alias("artist_name"))
            .dropDuplicates(["snapshot_id", "position", "artist_pos"]))
    current = latest_records(catalog, kind="artist").select(
        F.col("id").alias("artist_id"), F.col("name").alias("catalog_name"),
        "followers", "popularity", "genres")
    return arts.join(current, "artist_id", "left").select(
        "snapshot_id", "position", "artist_pos", "artist_id", "artist_name", "catalog_name",
        "followers", "popularity", "genres")
