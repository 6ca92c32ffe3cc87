"""What the game log says about teams and people over time: season totals,
records, runs per inning and debuts.

Every job reads each game once and only the columns it needs; a game's two
sides, or its people, come from one ``inline`` over an array of structs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.games import _GAME_ID_SQL, _GAMES_SQL, UMPIRES, distinct_games, with_game_id
from tessera.sources.schemas import GAME_SIDE_STATS
from tessera.sources.tables import read_input

TEAM_STATISTICS = ["runs", *GAME_SIDE_STATS]

# A line score: one digit an inning, ten or more in parentheses, x for an inning not batted.
INNING = r"[0-9xX]|\([1-9][0-9]+\)"

# Columns that name people, by role.
PLAYER_COLUMNS = [*[f"{side}_player_{slot}_id" for side in "vh" for slot in range(1, 10)],
                  "v_starting_pitcher_id", "h_starting_pitcher_id", "winning_pitcher_id", "losing_pitcher_id",
                  "saving_pitcher_id", "winning_rbi_batter_id"]
ROLE_COLUMNS = {"player": PLAYER_COLUMNS, "manager": ["v_manager_id", "h_manager_id"],
                "umpire": [column for column, _ in UMPIRES]}
# Debut columns of the person lookup, by role.
DEBUT_COLUMNS = {"player": "player_debut", "manager": "mgr_debut", "umpire": "ump_debut"}


def team_games(log: DataFrame) -> DataFrame:
    """Two rows per game: a side's runs, the other side's, and its statistics."""
    def side(own: str, other: str) -> Column:
        return F.struct(F.col(f"{own}_name").alias("team_id"), F.col(f"{own}_score").alias("runs"),
                        F.col(f"{other}_score").alias("runs_allowed"),
                        *[F.col(f"{own}_{s}").alias(s) for s in GAME_SIDE_STATS])

    games = with_game_id(distinct_games(log))
    return games.select("game_id", F.floor(F.col("date") / 10_000).cast("int").alias("season"),
                        F.inline(F.array(side("v", "h"), side("h", "v"))))


def season_stats(sides: DataFrame) -> DataFrame:
    """Games, results, runs and summed statistics of each team and season."""
    own, other = F.col("runs"), F.col("runs_allowed")
    return sides.groupBy("season", "team_id").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(own > other).alias("wins"),
        F.count_if(own < other).alias("losses"), F.count_if(own == other).alias("ties"),
        *[F.sum(c).alias(c) for c in ["runs", "runs_allowed", *GAME_SIDE_STATS]])


def game_log_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season totals of every team."""
    return season_stats(team_games(read_input(spark, data_dir, "game_log")))


def record_holders(rows: DataFrame, scope: str) -> DataFrame:
    """The rows that reach the greatest positive value of a statistic, one per statistic.

    The greatest values are one row, so a second pass over the rows gives only the holders.
    """
    best = rows.agg(F.struct(*[F.max(s).alias(s) for s in TEAM_STATISTICS]).alias("best")).scalar()
    held = F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(s).cast("long").alias("value"),
                              F.col("best")[s].cast("long").alias("best")) for s in TEAM_STATISTICS])
    holders = rows.withColumn("best", best).select(
        "team_id", "season", "game_id",
        F.inline(F.filter(held, lambda h: (h["value"] == h["best"]) & (h["value"] > 0))))
    return holders.select(F.lit(scope).alias("scope"), "statistic", "value", "team_id", "season", "game_id").distinct()


def game_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record values of 29 team statistics in one game and in one season, with all holders."""
    sides = team_games(read_input(spark, data_dir, "game_log"))
    seasons = season_stats(sides).withColumn("game_id", F.lit(None).cast("string"))
    return record_holders(sides, "game").unionByName(record_holders(seasons, "season"))


def innings(log: DataFrame) -> DataFrame:
    """Runs per game, side and inning; a line score with anything unknown in it gives no rows."""
    games = with_game_id(distinct_games(log))
    sides = games.select("game_id", F.inline(F.array(
        F.struct(F.lit(False).alias("home"), F.col("v_line_score").alias("line")),
        F.struct(F.lit(True).alias("home"), F.col("h_line_score").alias("line")))))
    listed = (sides.filter(F.col("line").rlike(rf"\A(?:{INNING})+\z"))
              .select("game_id", "home", F.posexplode(F.regexp_extract_all("line", F.lit(INNING), F.lit(0)))))
    runs = F.when(~F.lower("col").eqNullSafe("x"), F.regexp_replace("col", "[()]", "").try_cast("int"))
    return listed.select("game_id", "home", (F.col("pos") + 1).alias("inning"), runs.alias("runs"))


def game_log_innings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line scores of all games as one row per inning."""
    return innings(read_input(spark, data_dir, "game_log"))


def debuts(log: DataFrame, codes: DataFrame) -> DataFrame:
    """First game date of each person and role in the log beside the date the lookup lists."""
    people = F.array(*[F.struct(F.lit(role).alias("role"), F.col(c).alias("person_id"))
                       for role, columns in ROLE_COLUMNS.items() for c in columns])
    logged = (log.select("date", F.inline(people)).filter(F.col("person_id").isNotNull())
              .groupBy("person_id", "role").agg(F.min("date").alias("log_debut")))
    dates = F.array(*[F.struct(F.lit(role).alias("role"), F.col(c).alias("text")) for role, c in DEBUT_COLUMNS.items()])
    form = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
    listed = (codes.select(F.col("id").alias("person_id"), F.inline(dates))
              .filter(F.col("person_id").isNotNull() & F.col("text").rlike(form))
              .groupBy("person_id", "role")
              .agg(F.min(F.regexp_replace("text", form, "$3$1$2").cast("int")).alias("listed_debut")))
    return (logged.join(listed, ["person_id", "role"], "full_outer")
            .filter(F.coalesce("log_debut", "listed_debut").isNotNull())
            .select("person_id", "role", "log_debut", "listed_debut",
                    (F.col("log_debut") == F.col("listed_debut")).alias("agrees")))


def game_log_debuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debuts of players, managers and umpires: from the games and as listed."""
    return debuts(read_input(spark, data_dir, "game_log"), read_input(spark, data_dir, "person_codes"))


def _sides_sql() -> str:
    def side(own: str, other: str) -> str:
        stats = ", ".join(f"{own}_{s} AS {s}" for s in GAME_SIDE_STATS)
        return (f"SELECT {_GAME_ID_SQL} AS game_id, date // 10000 AS season, {own}_name AS team_id, "
                f"{own}_score AS runs, {other}_score AS runs_allowed, {stats} FROM ({_GAMES_SQL})")
    return f"{side('v', 'h')} UNION ALL {side('h', 'v')}"


# Reference SQL (DuckDB) for the season totals.
GAME_LOG_SEASON_STATS_SQL = f"""
SELECT season, team_id, count(*) AS games, count(*) FILTER (WHERE runs > runs_allowed) AS wins,
       count(*) FILTER (WHERE runs < runs_allowed) AS losses, count(*) FILTER (WHERE runs = runs_allowed) AS ties,
       {", ".join(f"CAST(sum({c}) AS BIGINT) AS {c}" for c in ["runs", "runs_allowed", *GAME_SIDE_STATS])}
FROM ({_sides_sql()}) GROUP BY season, team_id
"""

# Reference SQL (DuckDB) for the records.
GAME_LOG_RECORDS_SQL = f"""
WITH sides AS ({_sides_sql()}), seasons AS ({GAME_LOG_SEASON_STATS_SQL}),
v AS ({" UNION ALL ".join(
    f"SELECT 'game' AS scope, '{s}' AS statistic, CAST({s} AS BIGINT) AS value, team_id, season, game_id FROM sides "
    f"UNION ALL SELECT 'season', '{s}', {s}, team_id, season, NULL FROM seasons" for s in TEAM_STATISTICS)})
SELECT DISTINCT * FROM v WHERE value > 0 AND value = (
  SELECT max(value) FROM v AS w WHERE w.scope = v.scope AND w.statistic = v.statistic)
"""

# Reference SQL (DuckDB) for the innings.
GAME_LOG_INNINGS_SQL = rf"""
WITH g AS ({_GAMES_SQL}),
s AS (SELECT {_GAME_ID_SQL} AS game_id, false AS home, v_line_score AS line FROM g
      UNION ALL SELECT {_GAME_ID_SQL}, true, h_line_score FROM g),
i AS (SELECT game_id, home, regexp_extract_all(line, '{INNING}') AS parts FROM s
      WHERE regexp_full_match(line, '({INNING})+'))
SELECT game_id, home, CAST(inning AS INTEGER) AS inning,
       TRY_CAST(regexp_replace(parts[inning], '[()]', '', 'g') AS INTEGER) AS runs
FROM (SELECT *, unnest(range(1, len(parts) + 1)) AS inning FROM i)
"""

_LOGGED_SQL = " UNION ALL ".join(f"SELECT '{role}' AS role, {c} AS person_id, date FROM game_log"
                                 for role, columns in ROLE_COLUMNS.items() for c in columns)
_LISTED_SQL = " UNION ALL ".join(f"SELECT '{role}' AS role, id AS person_id, {c} AS text FROM person_codes"
                                 for role, c in DEBUT_COLUMNS.items())

# Reference SQL (DuckDB) for the debuts.
GAME_LOG_DEBUTS_SQL = f"""
WITH a AS (SELECT person_id, role, min(date) AS log_debut FROM ({_LOGGED_SQL})
           WHERE person_id IS NOT NULL GROUP BY ALL),
b AS (SELECT person_id, role, min(CAST(text[7:10] || text[1:2] || text[4:5] AS INTEGER)) AS listed_debut
      FROM ({_LISTED_SQL}) WHERE person_id IS NOT NULL AND regexp_full_match(text, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
      GROUP BY ALL)
SELECT person_id, role, log_debut, listed_debut, log_debut = listed_debut AS agrees
FROM a FULL JOIN b USING (person_id, role) WHERE coalesce(log_debut, listed_debut) IS NOT NULL
"""
