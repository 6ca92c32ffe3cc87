from pyspark.sql import functions as F

from tessera.operators.relational import assign_ids
from tessera.plans import games as gm
from tessera.sources.schemas import GAME_LOG
from tests.compare import assert_same


def _game(**kw):
    row = {f.name: None for f in GAME_LOG.fields}
    row.update(date=20160405, number_of_game=0, h_name="ABC", v_name="XYZ", h_score=1, v_score=1)
    row.update(kw)
    return tuple(row[f.name] for f in GAME_LOG.fields)


def test_game_rules(spark):
    log = spark.createDataFrame([
        _game(day_night="D", hp_umpire_id="ump1", winning_pitcher_id="w1", losing_pitcher_id="l1",
              h_player_1_id="p1", h_player_1_def_pos=6.0, h_player_2_id="p2", h_player_2_def_pos=None,
              h_player_3_id="p3", h_player_3_def_pos=10.0),
        _game(day_night="D", hp_umpire_id="ump1", winning_pitcher_id="w1", losing_pitcher_id="l1",
              h_player_1_id="p1", h_player_1_def_pos=6.0, h_player_2_id="p2", h_player_2_def_pos=None,
              h_player_3_id="p3", h_player_3_def_pos=10.0),   # exact copy
        _game(number_of_game=1, day_night="X", h_score=3, v_score=2, winning_pitcher_id="w2"),
    ], GAME_LOG)
    games = {r.game_id: r for r in gm.games_table(log).collect()}
    assert set(games) == {"ABC201604050", "ABC201604051"}
    assert games["ABC201604050"].day is True and games["ABC201604051"].day is None
    apps = {(r.game_id, r.person_id, r.appearance_type_id): r.team_id for r in gm.person_appearances(log).collect()}
    # tie: both decisions credited to the visitor
    assert apps[("ABC201604050", "w1", "AWP")] == "XYZ" and apps[("ABC201604050", "l1", "ALP")] == "XYZ"
    assert apps[("ABC201604051", "w2", "AWP")] == "ABC"
    assert apps[("ABC201604050", "ump1", "UHP")] is None
    assert ("ABC201604050", "p1", "D6") in apps and ("ABC201604050", "p3", "D10") in apps
    assert ("ABC201604050", "p2", None) in apps
    assert gm.team_appearances(log).count() == 4


def test_reload_adds_nothing(spark):
    log = spark.createDataFrame([_game(), _game(number_of_game=2)], GAME_LOG)
    once = gm.load_games(spark.createDataFrame([], gm.games_table(log).schema), log)
    twice = gm.load_games(once, log)
    assert once.count() == twice.count() == 2


def test_assign_ids_dense(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k"))
    ids = sorted(r.id for r in assign_ids(df, ["k"], "id", partitions=5).collect())
    assert ids == list(range(1, 1001))
    firsts = assign_ids(df, ["k"], "id", partitions=5).orderBy("k").limit(3).collect()
    assert [r.id for r in firsts] == [1, 2, 3]


def test_queries_match_sql(spark, sf001, odd_dir):
    pairs = [
        (gm.game_table, gm.GAME_TABLE_SQL),
        (gm.team_appearance, gm.TEAM_APPEARANCE_SQL),
        (gm.person_appearance, gm.PERSON_APPEARANCE_SQL),
        (gm.person_table, gm.PERSON_TABLE_SQL),
        (gm.appearance_orphans, gm.APPEARANCE_ORPHANS_SQL),
        (gm.game_appearance_reconcile, gm.GAME_APPEARANCE_RECONCILE_SQL),
        (gm.league_game_span, gm.LEAGUE_GAME_SPAN_SQL),
        (gm.first_last_games, gm.FIRST_LAST_GAMES_SQL),
    ]
    for d in (sf001, odd_dir):
        for fn, sql in pairs:
            assert_same(fn(spark, d), sql, d)


def test_normalize_keys_hold_except_missing_persons(spark, sf001):
    report = {r.table_name: r for r in gm.game_log_normalize(spark, sf001).collect()}
    assert set(report) == {"person", "park", "league", "appearance_type", "team", "game",
                           "team_appearance", "person_appearance"}
    assert report["team_appearance"].broken_keys == 0
    orphans = gm.appearance_orphans(spark, sf001).count()
    assert report["person_appearance"].broken_keys == orphans


def test_each_broken_key_is_counted(spark):
    def one(schema, *values):
        return spark.createDataFrame([values], schema)

    tables = {
        "person": one("person_id string", "p"), "appearance_type": one("appearance_type_id string", "MM"),
        "park": one("park_id string", "a"), "league": one("league_id string", "NL"),
        "team": one("team_id string, league_id string", "ABC", "none"),
        "game": one("game_id string, park_id string", "g", "none"),
        "team_appearance": one("game_id string, team_id string, league_id string", "none", "none", "none"),
        "person_appearance": one("game_id string, team_id string, person_id string, appearance_type_id string", *["none"] * 4),
    }
    for name, keys in gm.FOREIGN_KEYS.items():
        assert gm.broken_keys(tables, name) == {key: 1 for key, _ in keys}


def test_season_files_load_once(spark, odd_dir, scratch):
    rows = gm.read_input(spark, odd_dir, "game_log").filter("date >= 20130000")
    rows.write.parquet(f"{scratch}/game_log.parquet")
    report = gm.game_log_season_loads(spark, scratch, f"{scratch}/tables")
    assert_same(report, gm.GAME_LOG_SEASON_LOADS_SQL, scratch)

    def stored():
        return {name: sorted(map(str, spark.read.parquet(f"{scratch}/tables/{name}").collect())) for name in ("game", "team_appearance", "person_appearance")}

    before = stored()
    again = gm.load_csv(spark, f"{scratch}/tables/files/season=2014", rows.schema)
    assert sorted(map(str, again.collect())) == sorted(map(str, rows.filter("date div 10000 = 2014").collect()))
    gm.load_season(again, f"{scratch}/tables")
    assert stored() == before
    people = spark.read.parquet(f"{scratch}/tables/person_appearance")
    assert people.select("appearance_id").distinct().count() == people.count()


def test_a_season_is_compared_with_its_own_folder_only(spark, odd_dir, scratch):
    log = gm.read_input(spark, odd_dir, "game_log").filter("date >= 20150000")
    gm.load_season(log, scratch)
    for name in ("game", "team_appearance", "person_appearance"):
        assert spark.read.parquet(f"{scratch}/{name}/season=2016").count() == spark.read.parquet(f"{scratch}/{name}").filter("season = 2016").count() > 0


def test_all_tables_load_twice(spark, sf0001, scratch):
    first = sorted(gm.game_log_normalize(spark, sf0001, scratch).collect())
    assert sorted(gm.game_log_normalize(spark, sf0001, scratch).collect()) == first
