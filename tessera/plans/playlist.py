"""Liked videos to an ordered playlist of catalog tracks.

API pages are deduplicated (the latest fetch of a page wins), flattened
with their array positions, and collapsed per account and title (last
occurrence's data, first occurrence's place).  A track catalog stands in for
a search service: it is reduced to one best hit per lower-cased
(track, artist) before a single join, so songs with many hits never multiply
the liked items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import first_match, keep_last, keep_last_at_first_position
from tessera.sources.tables import read_input

PAGE_SIZE = 50


def latest_pages(pages: DataFrame) -> DataFrame:
    """One row per (account, page): the latest fetch, then the greatest request."""
    return keep_last(pages, ["account_id", "page_number"], ["fetched_at", "request_id"])


def flatten(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """One row per liked item with its position across pages."""
    items = latest_pages(pages).select(
        "account_id", "page_number", F.posexplode("items").alias("idx", "item"))
    return items.select(
        "account_id",
        (F.col("page_number").cast("long") * page_size + F.col("idx")).alias("position"),
        F.col("item.id").alias("video_id"), F.col("item.snippet.title").alias("title"),
        F.col("item.music.track").alias("track"), F.col("item.music.artist").alias("artist"))


def collapse(flat: DataFrame) -> DataFrame:
    """Per account and title: last occurrence's data at the first position."""
    return keep_last_at_first_position(flat, ["account_id", "title"], "position").select(
        "account_id", "title", "first_position", "video_id", "track", "artist")


def liked_items_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Liked items of every account, one row per item in liked order."""
    return flatten(read_input(spark, data_dir, "liked_videos"))


def liked_items_collapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Liked items with equal titles collapsed per account."""
    return collapse(liked_items_flat(spark, data_dir))


def match_catalog(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach the best catalog URI (smallest rank, then uri) to each item by
    case-insensitive track and artist; NULL when there is no hit."""
    return first_match(items, catalog.filter(F.col("artist").isNotNull()),
                       ["track", "artist"], ["track", "artist"], ["rank", "uri"], "uri")


def catalog_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best catalog hit for each distinct liked (track, artist)."""
    pairs = (liked_items_collapsed(spark, data_dir)
             .filter(F.col("track").isNotNull() & F.col("artist").isNotNull())
             .select("track", "artist").distinct())
    return match_catalog(pairs, read_input(spark, data_dir, "track_catalog")).select("track", "artist", "uri")


def playlists(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    items = collapse(flatten(pages))
    kept = items.filter(F.col("track").isNotNull() & F.col("artist").isNotNull())
    matched = match_catalog(kept, catalog)
    per_account = matched.groupBy("account_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("uri").isNotNull(),
                                           F.struct("first_position", "uri")))).alias("_hits"),
        F.count_if(F.col("uri").isNull()).alias("_unmatched"))
    dropped = (items.filter(F.col("track").isNull() | F.col("artist").isNull())
               .groupBy("account_id").agg(F.count(F.lit(1)).alias("_dropped")))
    accounts = pages.select("account_id").distinct()
    out = accounts.join(per_account, "account_id", "left").join(dropped, "account_id", "left")
    uris = F.transform(F.coalesce(F.col("_hits"), F.array().cast("array<struct<first_position:bigint,uri:string>>")),
                       lambda h: h["uri"])
    return out.select("account_id", F.to_json(uris).alias("uris"),
                      F.size(uris).cast("int").alias("matched"),
                      F.coalesce("_unmatched", F.lit(0)).cast("int").alias("unmatched"),
                      F.coalesce("_dropped", F.lit(0)).cast("int").alias("dropped"))


def build_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: the JSON array of matched track URIs in liked order, with
    counts of matched, unmatched and dropped items."""
    return playlists(read_input(spark, data_dir, "liked_videos"), read_input(spark, data_dir, "track_catalog"))


_PAGES_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id, page_number ORDER BY fetched_at DESC, request_id DESC) AS rn
  FROM liked_videos
) WHERE rn = 1
"""

# Reference SQL (DuckDB) for the flattened liked items.
LIKED_ITEMS_FLAT_SQL = f"""
WITH p AS ({_PAGES_SQL}),
u AS (SELECT account_id, page_number, unnest(items) AS item, generate_subscripts(items, 1) AS i FROM p)
SELECT account_id, CAST(page_number AS BIGINT) * 50 + i - 1 AS position, item.id AS video_id,
       item.snippet.title AS title, item.music.track AS track, item.music.artist AS artist
FROM u
"""

# Reference SQL (DuckDB) for the collapsed liked items.
LIKED_ITEMS_COLLAPSED_SQL = f"""
WITH f AS ({LIKED_ITEMS_FLAT_SQL})
SELECT account_id, title, min(position) AS first_position, arg_max_null(video_id, position) AS video_id,
       arg_max_null(track, position) AS track, arg_max_null(artist, position) AS artist
FROM f GROUP BY account_id, title
"""

_BEST_SQL = """
SELECT lower(track) AS lt, lower(artist) AS la, arg_min(uri, (rank, uri)) AS uri
FROM track_catalog WHERE artist IS NOT NULL GROUP BY 1, 2
"""

# Reference SQL (DuckDB) for the best catalog hit per liked pair.
CATALOG_FIRST_MATCH_SQL = f"""
WITH c AS ({LIKED_ITEMS_COLLAPSED_SQL}),
pairs AS (SELECT DISTINCT track, artist FROM c WHERE track IS NOT NULL AND artist IS NOT NULL),
best AS ({_BEST_SQL})
SELECT p.track, p.artist, b.uri FROM pairs p LEFT JOIN best b ON b.lt = lower(p.track) AND b.la = lower(p.artist)
"""

# Reference SQL (DuckDB) for the playlist payloads.
BUILD_PLAYLIST_SQL = f"""
WITH c AS ({LIKED_ITEMS_COLLAPSED_SQL}),
best AS ({_BEST_SQL}),
kept AS (
  SELECT c.account_id, c.first_position, b.uri FROM c LEFT JOIN best b
    ON b.lt = lower(c.track) AND b.la = lower(c.artist)
  WHERE c.track IS NOT NULL AND c.artist IS NOT NULL
),
agg AS (
  SELECT account_id, list(uri ORDER BY first_position) FILTER (WHERE uri IS NOT NULL) AS uris,
         count(*) FILTER (WHERE uri IS NULL) AS unmatched
  FROM kept GROUP BY account_id
),
dropped AS (
  SELECT account_id, count(*) AS dropped FROM c WHERE track IS NULL OR artist IS NULL GROUP BY account_id
),
accounts AS (SELECT DISTINCT account_id FROM liked_videos)
SELECT a.account_id, CAST(to_json(coalesce(agg.uris, []::VARCHAR[])) AS VARCHAR) AS uris,
       CAST(len(coalesce(agg.uris, []::VARCHAR[])) AS INTEGER) AS matched,
       CAST(coalesce(agg.unmatched, 0) AS INTEGER) AS unmatched,
       CAST(coalesce(d.dropped, 0) AS INTEGER) AS dropped
FROM accounts a LEFT JOIN agg ON agg.account_id = a.account_id LEFT JOIN dropped d ON d.account_id = a.account_id
"""
