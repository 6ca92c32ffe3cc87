"""Baseball game log to normalised tables.

The wide log (one row per game, 161 columns) is deduplicated once on the game
identity, then reshaped with ``inline`` over arrays of structs: one scan
yields both team appearances of a game, and one scan yields all fifty person
appearances (umpires, managers, decision pitchers, starters and both
line-ups).  Loads are insert-if-absent, so reruns add nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tessera.functions.scalar import case, concat_key
from tessera.operators.relational import insert_ignore, orphans, rows_at_extremes
from tessera.session import fresh_dir
from tessera.sources.files import dump_csv, load_csv
from tessera.sources.schemas import GAME_SIDE_STATS
from tessera.sources.tables import read_input

GAME_KEY = ["date", "h_name", "number_of_game"]

# League codes and names.
LEAGUES = [("NL", "National League"), ("AL", "American League"), ("AA", "American Association"),
           ("FL", "Federal League"), ("PL", "Players League"), ("UA", "Union Association")]

# Umpire columns and their appearance codes.
UMPIRES = [("hp_umpire_id", "UHP"), ("first_base_umpire_id", "U1B"), ("second_base_umpire_id", "U2B"),
           ("third_base_umpire_id", "U3B"), ("lf_umpire_id", "ULF"), ("rf_umpire_id", "URF")]

# Appearance types: code, name, category.  Fielding codes D1-D10 follow the
# scorer's position numbers (10 is the designated hitter).
FIELD_POSITIONS = ["Pitcher", "Catcher", "1st Base", "2nd Base", "3rd Base", "Shortstop",
                   "Left Field", "Center Field", "Right Field", "Designated Hitter"]
APPEARANCE_TYPES = (
    [("UHP", "Home Plate Umpire", "umpire"), ("U1B", "First Base Umpire", "umpire"),
     ("U2B", "Second Base Umpire", "umpire"), ("U3B", "Third Base Umpire", "umpire"),
     ("ULF", "Left Field Umpire", "umpire"), ("URF", "Right Field Umpire", "umpire"),
     ("MM", "Manager", "manager"), ("PSP", "Starting Pitcher", "pitcher"),
     ("AWP", "Winning Pitcher", "award"), ("ALP", "Losing Pitcher", "award"),
     ("ASP", "Saving Pitcher", "award"), ("AWB", "Winning RBI Batter", "award")]
    + [(f"O{i}", f"Batter {i}", "offense") for i in range(1, 10)]
    + [(f"D{i}", name, "defense") for i, name in enumerate(FIELD_POSITIONS, start=1)]
)

GAME_COLUMNS = ["game_id", "date", "number_of_game", "park_id", "length_outs", "day", "completion",
                "forfeit", "protest", "attendance", "length_minutes", "additional_info", "acquisition_info"]
APPEARANCE_COLUMNS = ["game_id", "team_id", "person_id", "appearance_type_id"]


def game_id() -> Column:
    """Home team code, eight-digit date and game number, e.g. 'ABC201604050'."""
    return concat_key(F.col("h_name"), F.lpad(F.col("date").cast("string"), 8, "0"), F.col("number_of_game"))


def distinct_games(log: DataFrame) -> DataFrame:
    """One row per game: repeated log rows are identical copies."""
    return log.dropDuplicates(GAME_KEY)


def with_game_id(games: DataFrame) -> DataFrame:
    """Backfill the derived key: keep a present game_id, derive missing ones."""
    if "game_id" in games.columns:
        return games.withColumn("game_id", F.coalesce(F.col("game_id"), game_id()))
    return games.withColumn("game_id", game_id())


def games_table(log: DataFrame) -> DataFrame:
    g = with_game_id(distinct_games(log))
    day = case([(F.col("day_night") == "D", True), (F.col("day_night") == "N", False)], None)
    return g.select("game_id", "date", "number_of_game", "park_id", "length_outs", day.cast("boolean").alias("day"),
                    "completion", F.col("forefeit").alias("forfeit"), "protest", "attendance",
                    "length_minutes", "additional_info", "acquisition_info")


def load_games(target: DataFrame, log: DataFrame) -> DataFrame:
    """Insert games absent from ``target``; existing games win."""
    return insert_ignore(target, games_table(log), ["game_id"])


def _empty_like(spark: SparkSession, df: DataFrame) -> DataFrame:
    return spark.createDataFrame([], df.schema)


def load_absent(incoming: DataFrame, path: str, keys: Sequence[str], number: str | None = None) -> DataFrame:
    """Append to the table at ``path`` the rows whose key it lacks; make the table if there is none.

    Stored rows stay as they are, and NULLs in a key equal each other.  With ``number``,
    new rows get an ID of that name above all stored ones; IDs are unique but may skip numbers.
    """
    spark = incoming.sparkSession
    columns = [*([number] if number else []), *incoming.columns]
    schema = StructType([*([StructField(number, LongType())] if number else []), *incoming.schema.fields])
    try:
        stored = spark.read.schema(schema).parquet(path)
        known = stored.select(*[F.col(k).alias(f"_{k}") for k in keys])
        fresh = incoming.join(known, reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]), "left_anti")
        last = F.coalesce(stored.select(F.max(number)).scalar(), F.lit(0)) if number else None
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        fresh, last = incoming, F.lit(0)
    fresh = fresh.dropDuplicates(list(keys))
    if number:
        fresh = fresh.withColumn(number, last + 1 + F.monotonically_increasing_id())
    fresh.select(*columns).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def game_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the game table: one row per game with its derived key, day flag
    and game facts; games already present are kept as they are."""
    incoming = games_table(read_input(spark, data_dir, "game_log"))
    return load_absent(incoming, target or fresh_dir(spark, "game"), ["game_id"])


def team_appearances(log: DataFrame) -> DataFrame:
    def side(prefix: str, home: str) -> str:
        stats = ", ".join(f"{prefix}_{s} AS {s}" for s in ["score", "line_score", *GAME_SIDE_STATS])
        return f"struct({home} AS home, {prefix}_name AS team_id, {prefix}_league AS league_id, {stats})"

    return with_game_id(distinct_games(log)).selectExpr("game_id", f"inline(array({side('v', 'false')}, {side('h', 'true')}))")


def team_appearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two rows per game, visiting and home side, with the side's score,
    line score and 28 statistics."""
    return team_appearances(read_input(spark, data_dir, "game_log"))


def person_appearances(log: DataFrame) -> DataFrame:
    winner = "CASE WHEN h_score > v_score THEN h_name ELSE v_name END"
    loser = "CASE WHEN h_score < v_score THEN h_name ELSE v_name END"

    def entry(person: str, team: str, code: str) -> str:
        return f"struct(CAST({team} AS STRING) AS team_id, {person} AS person_id, {code} AS appearance_type_id)"

    entries = [entry(col, "NULL", f"'{code}'") for col, code in UMPIRES]
    for side in ("v", "h"):
        entries.append(entry(f"{side}_manager_id", f"{side}_name", "'MM'"))
        entries.append(entry(f"{side}_starting_pitcher_id", f"{side}_name", "'PSP'"))
    entries += [entry("winning_pitcher_id", winner, "'AWP'"), entry("saving_pitcher_id", winner, "'ASP'"),
                entry("winning_rbi_batter_id", winner, "'AWB'"), entry("losing_pitcher_id", loser, "'ALP'")]
    for side in ("v", "h"):
        for slot in range(1, 10):
            player = f"{side}_player_{slot}"
            entries.append(entry(f"{player}_id", f"{side}_name", f"'O{slot}'"))
            entries.append(entry(f"{player}_id", f"{side}_name", f"'D' || TRY_CAST({player}_def_pos AS INT)"))
    # A person can hold one role twice in a game's row, never across games.
    rows = with_game_id(distinct_games(log)).selectExpr("game_id", f"inline(array_distinct(array({', '.join(entries)})))")
    return rows.filter("person_id IS NOT NULL").select(*APPEARANCE_COLUMNS)


def person_appearance(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Person appearances of every game with role codes, loaded with a surrogate
    appearance ID; appearances already present are kept as they are."""
    apps = person_appearances(read_input(spark, data_dir, "game_log"))
    stored = load_absent(apps, target or fresh_dir(spark, "person-appearance"), APPEARANCE_COLUMNS, "appearance_id")
    return stored.select(*APPEARANCE_COLUMNS)


def persons(codes: DataFrame) -> DataFrame:
    return codes.select(F.col("id").alias("person_id"), F.col("first").alias("first_name"),
                        F.col("last").alias("last_name"))


def person_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Person lookup loaded insert-if-absent: one row per person code."""
    incoming = persons(read_input(spark, data_dir, "person_codes"))
    return load_absent(incoming, target or fresh_dir(spark, "person"), ["person_id"])


def appearance_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person appearances whose person is missing from the person lookup."""
    apps = person_appearances(read_input(spark, data_dir, "game_log"))
    codes = read_input(spark, data_dir, "person_codes")
    return orphans(apps, codes, "person_id", "id").select(*APPEARANCE_COLUMNS)


def game_appearance_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct games in the log, in team appearances and in person appearances."""
    log = read_input(spark, data_dir, "game_log")
    games = log.select(*GAME_KEY).distinct().select(F.count(F.lit(1))).scalar()
    teams = team_appearances(log).select(F.count_distinct("game_id")).scalar()
    people = person_appearances(log).select(F.count_distinct("game_id")).scalar()
    return log.sparkSession.range(1).select(games.alias("game_count"),
                                            teams.alias("games_with_team_appearances"),
                                            people.alias("games_with_person_appearances"))


def league_game_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last game date and game count per home league."""
    g = distinct_games(read_input(spark, data_dir, "game_log").select(*GAME_KEY, "h_league"))
    return (g.filter(F.col("h_league").isNotNull()).groupBy(F.col("h_league").alias("league"))
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.count(F.lit(1)).alias("games")))


def first_last_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games played on the earliest and on the latest date of the log."""
    g = with_game_id(distinct_games(read_input(spark, data_dir, "game_log")
                                    .select(*GAME_KEY, "v_name", "h_score", "v_score")))
    return rows_at_extremes(g, "date").select("which", "game_id", "date", "h_name", "v_name", "h_score", "v_score")


def normalized_tables(log: DataFrame, codes: DataFrame) -> dict[str, DataFrame]:
    """The eight normalised tables of the game log."""
    spark = log.sparkSession
    games = games_table(log)
    teams = team_appearances(log)
    people = person_appearances(log)
    team = (distinct_games(log).select(F.inline(F.array(
        F.struct(F.col("v_name").alias("team_id"), F.col("v_league").alias("league_id")),
        F.struct(F.col("h_name").alias("team_id"), F.col("h_league").alias("league_id")))))
        .groupBy("team_id").agg(F.max("league_id").alias("league_id")))
    park = (log.select("park_id").filter(F.col("park_id").isNotNull()).distinct())
    return {
        "person": persons(codes).dropDuplicates(["person_id"]),
        "park": park,
        "league": spark.createDataFrame(LEAGUES, "league_id string, name string"),
        "appearance_type": spark.createDataFrame(APPEARANCE_TYPES,
                                                 "appearance_type_id string, name string, category string"),
        "team": team,
        "game": games,
        "team_appearance": teams,
        "person_appearance": people,
    }


# Keys of the normalised tables.
TABLE_KEYS = {
    "person": ["person_id"], "park": ["park_id"], "league": ["league_id"], "appearance_type": ["appearance_type_id"],
    "team": ["team_id"], "game": ["game_id"], "team_appearance": ["game_id", "home"], "person_appearance": APPEARANCE_COLUMNS,
}


def load_tables(tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Load each table into the one of its name under ``root``, absent rows only."""
    def load(name: str) -> DataFrame:
        return load_absent(tables[name], f"{root}/{name}", TABLE_KEYS[name], "appearance_id" if name == "person_appearance" else None)

    with ThreadPoolExecutor(len(tables)) as pool:
        return dict(zip(tables, pool.map(load, tables)))


# Foreign keys of the normalised tables: column, and the table whose key of that name it points to.
FOREIGN_KEYS = {
    "person_appearance": [("person_id", "person"), ("appearance_type_id", "appearance_type"), ("game_id", "game"),
                          ("team_id", "team")],
    "team_appearance": [("game_id", "game"), ("team_id", "team"), ("league_id", "league")],
    "game": [("park_id", "park")],
    "team": [("league_id", "league")],
}


def broken_keys(tables: dict[str, DataFrame], name: str) -> dict[str, int]:
    """Per foreign key of a table, the rows that point to no row of the other table."""
    return {key: orphans(tables[name], tables[parent], key, key).count() for key, parent in FOREIGN_KEYS.get(name, [])}


def game_log_normalize(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the eight normalised tables and report, per table, its rows and
    how often a row breaks one of its foreign keys."""
    root = target or fresh_dir(spark, "game-log-normalized")
    tables = normalized_tables(read_input(spark, data_dir, "game_log"),
                               read_input(spark, data_dir, "person_codes"))
    written = load_tables(tables, root)
    rows = [(name, df.count(), sum(broken_keys(written, name).values())) for name, df in written.items()]
    return spark.createDataFrame(rows, "table_name string, rows long, broken_keys long")


# The season of a game, from its yyyymmdd date.
SEASON = "CAST(date DIV 10000 AS INT)"


def load_season(log: DataFrame, root: str) -> None:
    """Load log rows into the game and appearance tables under ``root``, one season after the other.

    The wide rows are reshaped for all seasons at once, since planning that takes Spark
    longer than loading a season.  A key names its game's season, so a season's rows are
    compared with the stored rows of that season only, which lie in a folder of their own.
    """
    spark, staged = log.sparkSession, fresh_dir(log.sparkSession, "seasons")
    log = log.repartitionByRange(*GAME_KEY)  # Copies meet, and a task writes few seasons.
    season = F.expr("CAST(substr(game_id, length(game_id) - 8, 4) AS INT)")
    tables = {"game": games_table(log), "team_appearance": team_appearances(log),
              "person_appearance": person_appearances(log).withColumn("appearance_id", last_id(spark, f"{root}/person_appearance", "appearance_id") + 1 + F.monotonically_increasing_id())}

    def stage(name: str) -> list[int]:
        tables[name].withColumn("season", season).write.partitionBy("season").parquet(f"{staged}/{name}")
        return [row["season"] for row in spark.read.parquet(f"{staged}/{name}").select("season").distinct().collect()] if name == "game" else []

    def load(name: str, part: str) -> None:
        try:
            rows = spark.read.schema(tables[name].schema).parquet(f"{staged}/{name}/{part}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return
        load_absent(rows, f"{root}/{name}/{part}", TABLE_KEYS[name])

    with ThreadPoolExecutor(len(tables)) as pool:
        for year in sorted(sum(pool.map(stage, tables), [])):
            list(pool.map(load, tables, [f"season={year}"] * len(tables)))


def last_id(spark: SparkSession, path: str, column: str) -> Column:
    """The greatest ID in the table at ``path``, or 0 if there is none."""
    try:
        return F.coalesce(spark.read.schema(f"{column} long").parquet(path).select(F.max(column)).scalar(), F.lit(0))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return F.lit(0)


def game_log_season_loads(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the log as one CSV file a season, load the files in season order, and report what each one added."""
    root = target or fresh_dir(spark, "game-log-seasons")
    log = read_input(spark, data_dir, "game_log").withColumn("season", F.expr(SEASON))
    dump_csv(log.repartition("season"), f"{root}/files", ["season"])
    files = load_csv(spark, f"{root}/files", log.schema)
    sizes = files.groupBy("season").agg(F.count("*").alias("log_rows"))
    load_season(files, root)
    for name, count in [("game", "games"), ("team_appearance", "team_appearances"), ("person_appearance", "person_appearances")]:
        added = spark.read.parquet(f"{root}/{name}").groupBy("season").agg(F.count("*").alias(count))
        sizes = sizes.join(added, "season", "left").withColumn(count, F.coalesce(count, F.lit(0)))
    return sizes


_GAMES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY date, h_name, number_of_game) AS rn FROM game_log
) WHERE rn = 1
"""
_GAME_ID_SQL = "h_name || lpad(CAST(date AS VARCHAR), 8, '0') || CAST(number_of_game AS VARCHAR)"

# Reference SQL (DuckDB) for the game table.
GAME_TABLE_SQL = f"""
SELECT {_GAME_ID_SQL} AS game_id, date, number_of_game, park_id, length_outs,
       CASE day_night WHEN 'D' THEN true WHEN 'N' THEN false END AS day, completion,
       forefeit AS forfeit, protest, attendance, length_minutes, additional_info, acquisition_info
FROM ({_GAMES_SQL})
"""

_STATS = ", ".join(f"{{p}}_{s} AS {s}" for s in GAME_SIDE_STATS)

# Reference SQL (DuckDB) for the team appearances.
TEAM_APPEARANCE_SQL = (
    f"WITH g AS ({_GAMES_SQL}) "
    f"SELECT {_GAME_ID_SQL} AS game_id, false AS home, v_name AS team_id, v_league AS league_id, "
    f"v_score AS score, v_line_score AS line_score, {_STATS.format(p='v')} FROM g "
    f"UNION ALL SELECT {_GAME_ID_SQL}, true, h_name, h_league, h_score, h_line_score, {_STATS.format(p='h')} FROM g"
)


def _person_sql() -> str:
    parts = [f"SELECT game_id, NULL AS team_id, {c} AS person_id, '{code}' AS appearance_type_id FROM g"
             for c, code in UMPIRES]
    for side in ("v", "h"):
        parts.append(f"SELECT game_id, {side}_name, {side}_manager_id, 'MM' FROM g")
        parts.append(f"SELECT game_id, {side}_name, {side}_starting_pitcher_id, 'PSP' FROM g")
    win = "CASE WHEN h_score > v_score THEN h_name ELSE v_name END"
    lose = "CASE WHEN h_score < v_score THEN h_name ELSE v_name END"
    parts += [f"SELECT game_id, {win}, winning_pitcher_id, 'AWP' FROM g",
              f"SELECT game_id, {win}, saving_pitcher_id, 'ASP' FROM g",
              f"SELECT game_id, {win}, winning_rbi_batter_id, 'AWB' FROM g",
              f"SELECT game_id, {lose}, losing_pitcher_id, 'ALP' FROM g"]
    for side in ("v", "h"):
        for slot in range(1, 10):
            p = f"{side}_player_{slot}"
            parts.append(f"SELECT game_id, {side}_name, {p}_id, 'O{slot}' FROM g")
            parts.append(f"SELECT game_id, {side}_name, {p}_id, "
                         f"'D' || CAST(CAST(trunc({p}_def_pos) AS INTEGER) AS VARCHAR) FROM g")
    union = " UNION ALL ".join(parts)
    return (f"WITH g AS (SELECT *, {_GAME_ID_SQL} AS game_id FROM ({_GAMES_SQL})), "
            f"a AS ({union}) SELECT DISTINCT game_id, CAST(team_id AS VARCHAR) AS team_id, person_id, "
            f"appearance_type_id FROM a WHERE person_id IS NOT NULL")


# Reference SQL (DuckDB) for the person appearances.
PERSON_APPEARANCE_SQL = _person_sql()

# Reference SQL (DuckDB) for what each season's file adds.
GAME_LOG_SEASON_LOADS_SQL = f"""
WITH people AS (SELECT CAST(substr(game_id, length(game_id) - 8, 4) AS INTEGER) AS season, count(*) AS n FROM ({PERSON_APPEARANCE_SQL}) GROUP BY ALL),
logs AS (SELECT CAST(date // 10000 AS INTEGER) AS season, count(*) AS log_rows, count(DISTINCT (date, h_name, number_of_game)) AS games FROM game_log GROUP BY ALL)
SELECT season, log_rows, games, 2 * games AS team_appearances, coalesce(n, 0) AS person_appearances FROM logs LEFT JOIN people USING (season)
"""

# Reference SQL (DuckDB) for the person table.
PERSON_TABLE_SQL = "SELECT id AS person_id, first AS first_name, last AS last_name FROM person_codes"

# Reference SQL (DuckDB) for appearances breaking the person key.
APPEARANCE_ORPHANS_SQL = (f"SELECT * FROM ({PERSON_APPEARANCE_SQL}) a "
                          "WHERE NOT EXISTS (SELECT 1 FROM person_codes p WHERE p.id = a.person_id)")

# Reference SQL (DuckDB) for the game and appearance reconciliation.
GAME_APPEARANCE_RECONCILE_SQL = f"""
SELECT (SELECT count(*) FROM (SELECT DISTINCT date, h_name, number_of_game FROM game_log)) AS game_count,
       (SELECT count(DISTINCT game_id) FROM ({TEAM_APPEARANCE_SQL})) AS games_with_team_appearances,
       (SELECT count(DISTINCT game_id) FROM ({PERSON_APPEARANCE_SQL})) AS games_with_person_appearances
"""

# Reference SQL (DuckDB) for the date span per home league.
LEAGUE_GAME_SPAN_SQL = f"""
SELECT h_league AS league, min(date) AS first_date, max(date) AS last_date, count(*) AS games
FROM ({_GAMES_SQL}) WHERE h_league IS NOT NULL GROUP BY h_league
"""

# Reference SQL (DuckDB) for the first and last games.
FIRST_LAST_GAMES_SQL = f"""
WITH g AS ({_GAMES_SQL})
SELECT 'first' AS which, {_GAME_ID_SQL} AS game_id, date, h_name, v_name, h_score, v_score
FROM g WHERE date = (SELECT min(date) FROM g)
UNION ALL
SELECT 'last', {_GAME_ID_SQL}, date, h_name, v_name, h_score, v_score
FROM g WHERE date = (SELECT max(date) FROM g)
"""
