import datetime as dt
import json

from tessera.plans import playlist as pl
from tessera.sources.schemas import LIKED_VIDEOS, TRACK_CATALOG
from tests.compare import assert_same


def _item(vid, title, track=None, artist=None, music=True):
    return (vid, (title,), (track, artist) if music else None)


def test_collapse_and_playlist(spark):
    # liked-video pages and catalog rows made up for the test
    t0, t1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    pages = spark.createDataFrame([
        (1, 7, 0, t0, [_item("a", "Song A", "x", "y"), _item("b", "Song B", "t", None)]),
        # page 0 fetched again later: this copy wins
        (2, 7, 0, t1, [_item("a", "Song A", "x", "y"), _item("b", "Song B", "t", None),
                       _item("c", "Song A", "X", "Y"), _item("d", "Tom & Jerry", "nohit", "z")]),
        (3, 7, 1, t0, []),
        (4, 8, 0, t0, []),
    ], LIKED_VIDEOS)
    catalog = spark.createDataFrame([("u2", "x", "y", 2), ("u1", "X", "Y", 1), ("u0", "x", None, 0)], TRACK_CATALOG)
    flat = pl.flatten(pages).orderBy("position").collect()
    assert [(r.position, r.video_id) for r in flat] == [(0, "a"), (1, "b"), (2, "c"), (3, "d")]
    col = {r.title: r for r in pl.collapse(pl.flatten(pages)).collect()}
    assert col["Song A"].first_position == 0 and col["Song A"].video_id == "c"
    out = {r.account_id: r for r in pl.playlists(pages, catalog).collect()}
    assert json.loads(out[7].uris) == ["u1"] and out[7].matched == 1
    assert out[7].unmatched == 1 and out[7].dropped == 1
    assert out[8].uris == "[]" and (out[8].matched, out[8].unmatched, out[8].dropped) == (0, 0, 0)


def test_queries_match_sql(spark, sf001, odd_dir):
    pairs = [
        (pl.liked_items_flat, pl.LIKED_ITEMS_FLAT_SQL),
        (pl.liked_items_collapsed, pl.LIKED_ITEMS_COLLAPSED_SQL),
        (pl.catalog_first_match, pl.CATALOG_FIRST_MATCH_SQL),
        (pl.build_playlist, pl.BUILD_PLAYLIST_SQL),
    ]
    for d in (sf001, odd_dir):
        for fn, sql in pairs:
            assert_same(fn(spark, d), sql, d)
