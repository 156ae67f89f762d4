"""Declared schemas of every landed table, topic and store.

Tables are always read with these schemas, never inferred, so a drifted
file fails loudly instead of silently changing a column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

CHART_ENTRIES = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("rank", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("artist", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("chart", T.StringType()),
    T.StructField("streams", T.LongType()),
    T.StructField("url", T.StringType()),
])

ALBUM = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("album_type", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("total_tracks", T.IntegerType()),
])

ARTIST_REF = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("uri", T.StringType()),
])

TRACK = T.StructType([
    T.StructField("album", ALBUM),
    T.StructField("artists", T.ArrayType(ARTIST_REF)),
    T.StructField("available_markets", T.ArrayType(T.StringType())),
    T.StructField("disc_number", T.IntegerType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("episode", T.BooleanType()),
    T.StructField("explicit", T.BooleanType()),
    T.StructField("external_ids", T.StructType([T.StructField("isrc", T.StringType())])),
    T.StructField("external_urls", T.StructType([T.StructField("web", T.StringType())])),
    T.StructField("href", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("is_local", T.BooleanType()),
    T.StructField("name", T.StringType()),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("preview_url", T.StringType()),
    T.StructField("track", T.BooleanType()),
    T.StructField("track_number", T.IntegerType()),
    T.StructField("type", T.StringType()),
    T.StructField("uri", T.StringType()),
])

PLAYLIST_ITEM = T.StructType([
    T.StructField("added_at", T.StringType()),
    T.StructField("added_by", T.StructType([T.StructField("id", T.StringType())])),
    T.StructField("is_local", T.BooleanType()),
    T.StructField("primary_color", T.StringType()),
    T.StructField("track", TRACK),
])

PLAYLIST_TRACKS = T.StructType([
    T.StructField("href", T.StringType()),
    T.StructField("total", T.IntegerType()),
    T.StructField("limit", T.IntegerType()),
    T.StructField("offset", T.IntegerType()),
    T.StructField("next", T.StringType()),
    T.StructField("items", T.ArrayType(PLAYLIST_ITEM)),
])

PLAYLIST_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("playlist_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("tracks", PLAYLIST_TRACKS),
])

CATALOG_ENTRIES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("followers", T.LongType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
    T.StructField("fetched_at", T.TimestampType()),
])

POST_CORPUS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("author", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
])

STORED_POSTS = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("track", T.StringType()),
    T.StructField("artist", T.StringType()),
    T.StructField("tweet", T.StringType()),
])

POST_MESSAGES = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("value", T.StringType()),
])

LABELLED_POSTS = T.StructType([
    T.StructField("post_ref", T.LongType()),
    T.StructField("entity", T.StringType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("tweet", T.StringType()),
    T.StructField("dataset", T.StringType()),
])

SENTIMENT_LEXICON = T.StructType([
    T.StructField("lexicon", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])

# The JSON object carried by a message of the posts topic.  Unknown fields
# are dropped by decoding against this schema.
POST_MESSAGE_VALUE = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("track", T.StringType()),
    T.StructField("artist", T.StringType()),
    T.StructField("tweet", T.StringType()),
])

TABLES = {
    "chart_entries": CHART_ENTRIES,
    "playlist_snapshots": PLAYLIST_SNAPSHOTS,
    "catalog_entries": CATALOG_ENTRIES,
    "post_corpus": POST_CORPUS,
    "stored_posts": STORED_POSTS,
    "post_messages": POST_MESSAGES,
    "labelled_posts": LABELLED_POSTS,
    "sentiment_lexicon": SENTIMENT_LEXICON,
}
