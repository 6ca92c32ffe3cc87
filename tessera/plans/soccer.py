"""Football league tables and their season trends.

The league table of every league and season is computed in one pass: matches
are deduplicated, each match is unpivoted into a home and an away row, one
grouped aggregate counts results and goals per team, and a window numbers
positions inside each league-season (a group of a few dozen teams).  The
"listed only with a home match" rule is a conditional count in the same
aggregate, not a separate semi-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import keep_first, rank_within, top_k_per_group
from tessera.operators.stats import correlation_by_group, ols_by_group
from tessera.sources.tables import read_input

STANDING_COLUMNS = ["league_id", "season", "position", "team_api_id", "team_long_name",
                    "mp", "w", "d", "l", "gf", "ga", "gd", "points"]


def counted_matches(matches: DataFrame) -> DataFrame:
    """One row per match_api_id (lowest id wins), scored matches only."""
    cols = ["id", "league_id", "season", "match_api_id", "home_team_api_id",
            "away_team_api_id", "home_team_goal", "away_team_goal"]
    first = keep_first(matches.select(*cols), "match_api_id", ["id"])
    return first.filter(F.col("home_team_goal").isNotNull() & F.col("away_team_goal").isNotNull())


def team_names(teams: DataFrame) -> DataFrame:
    """team_api_id -> team_long_name of its lowest-id row, unchanged."""
    return (teams.groupBy("team_api_id")
            .agg(F.min_by("team_long_name", "id").alias("team_long_name")))


def standings(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """League table per (league_id, season)."""
    m = counted_matches(matches)
    sides = m.select("league_id", "season", F.inline(F.array(
        F.struct(F.col("home_team_api_id").alias("team_api_id"), F.col("home_team_goal").alias("gf"),
                 F.col("away_team_goal").alias("ga"), F.lit(True).alias("home")),
        F.struct(F.col("away_team_api_id").alias("team_api_id"), F.col("away_team_goal").alias("gf"),
                 F.col("home_team_goal").alias("ga"), F.lit(False).alias("home")))))
    table = (sides.groupBy("league_id", "season", "team_api_id")
             .agg(F.count(F.lit(1)).cast("int").alias("mp"),
                  F.count_if(F.col("gf") > F.col("ga")).cast("int").alias("w"),
                  F.count_if(F.col("gf") == F.col("ga")).cast("int").alias("d"),
                  F.count_if(F.col("gf") < F.col("ga")).cast("int").alias("l"),
                  F.sum("gf").cast("int").alias("gf"), F.sum("ga").cast("int").alias("ga"),
                  F.count_if("home").alias("_home_matches"))
             .filter(F.col("_home_matches") > 0)
             .withColumn("gd", F.col("gf") - F.col("ga"))
             .withColumn("points", 3 * F.col("w") + F.col("d")))
    ranked = rank_within(table, ["league_id", "season"],
                         [F.desc("points"), F.desc("gd"), F.desc("gf"), F.desc("ga"), F.asc("team_api_id")])
    named = ranked.join(team_names(teams), "team_api_id", "left")
    return named.select(*[F.col(c).cast("int") if c == "position" else F.col(c) for c in STANDING_COLUMNS])


def _standings(spark: SparkSession, data_dir: str) -> DataFrame:
    return standings(read_input(spark, data_dir, "soccer_matches"),
                     read_input(spark, data_dir, "soccer_teams"))


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """League table of every league and season: mp, w, d, l, gf, ga, gd,
    points and position per team."""
    return _standings(spark, data_dir)


def team_averages(table: DataFrame) -> DataFrame:
    return (table.groupBy("league_id", "team_api_id")
            .agg(F.count(F.lit(1)).alias("seasons"),
                 F.avg("points").alias("avg_points"), F.avg("gf").alias("avg_gf"),
                 F.avg("ga").alias("avg_ga"), F.avg("gd").alias("avg_gd")))


def season_team_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's mean points, goals for, goals against and goal difference
    over the seasons it appears in the league tables."""
    return team_averages(_standings(spark, data_dir))


def default_chosen_teams(table: DataFrame, per_league: int = 4) -> DataFrame:
    """The teams with the most total points in each league (ties: smaller id)."""
    totals = table.groupBy("league_id", "team_api_id").agg(F.sum("points").alias("_total"))
    return top_k_per_group(totals, "league_id", per_league,
                           [F.desc("_total"), F.asc("team_api_id")]).select("league_id", "team_api_id")


def season_series(table: DataFrame, chosen: DataFrame) -> DataFrame:
    return (table.join(chosen, ["league_id", "team_api_id"], "left_semi")
            .select("league_id", "team_api_id", "season", "position", "points", "gf", "ga", "gd"))


def team_season_series(spark: SparkSession, data_dir: str,
                       teams: Sequence[int] | None = None) -> DataFrame:
    """Season-by-season position, points and goals of chosen teams; by default
    the four teams with the most total points in each league."""
    table = _standings(spark, data_dir)
    if teams is None:
        chosen = default_chosen_teams(table)
    else:
        chosen = (table.select("league_id", "team_api_id").distinct()
                  .filter(F.col("team_api_id").isin(list(teams))))
    return season_series(table, chosen)


def _by_regressor(table: DataFrame) -> DataFrame:
    return table.select("league_id", "points", F.inline(F.array(
        F.struct(F.lit("gf").alias("regressor"), F.col("gf").alias("x")),
        F.struct(F.lit("ga").alias("regressor"), F.col("ga").alias("x")))))


def goals_ols(table: DataFrame) -> DataFrame:
    return ols_by_group(_by_regressor(table), ["league_id", "regressor"], "points", "x")


def points_goals_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league, least squares of season points on goals for and on goals
    against, with standard errors, t, p, R^2 and F."""
    return goals_ols(_standings(spark, data_dir))


def points_goals_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league, Pearson r of season points with goals for and goals against."""
    return correlation_by_group(_by_regressor(_standings(spark, data_dir)),
                                ["league_id", "regressor"], "points", "x")


def fitted_points(table: DataFrame) -> DataFrame:
    fits = (goals_ols(table).filter(F.col("regressor") == "gf")
            .select("league_id", "intercept", "slope"))
    predicted = F.when(F.col("slope").isNotNull(), F.col("intercept") + F.col("slope") * F.col("gf"))
    return (table.join(fits, "league_id", "left")
            .select("league_id", "season", "team_api_id", "gf", "points",
                    predicted.alias("predicted"), (F.col("points") - predicted).alias("residual")))


def points_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each league-table row with the points its league's goals-for line
    predicts, and the residual."""
    return fitted_points(_standings(spark, data_dir))


def season_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per league across its seasons: seasons and teams seen,
    the team with the best average points, and the points-on-goals fits with
    their correlations."""
    table = _standings(spark, data_dir)
    averages = team_averages(table)
    best = (averages.groupBy("league_id")
            .agg(F.max_by(F.struct("team_api_id", "avg_points"),
                          F.struct("avg_points", -F.col("team_api_id"))).alias("_best"),
                 F.count(F.lit(1)).alias("teams")))
    seasons = table.groupBy("league_id").agg(F.count_distinct("season").alias("seasons"))
    fits = goals_ols(table)
    corr = correlation_by_group(_by_regressor(table), ["league_id", "regressor"], "points", "x")
    fit_wide = (fits.join(corr.drop("n"), ["league_id", "regressor"])
                .groupBy("league_id").pivot("regressor", ["gf", "ga"])
                .agg(F.first("slope").alias("slope"), F.first("r2").alias("r2"),
                     F.first("p_slope").alias("p_slope"), F.first("r").alias("r")))
    return (seasons.join(best, "league_id").join(fit_wide, "league_id", "left")
            .select("league_id", "seasons", "teams",
                    F.col("_best.team_api_id").alias("best_team_api_id"),
                    F.col("_best.avg_points").alias("best_avg_points"),
                    "gf_slope", "gf_r2", "gf_p_slope", "gf_r", "ga_slope", "ga_r2", "ga_p_slope", "ga_r"))


def distinct_seasons_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each league's distinct seasons numbered in order of first appearance
    (smallest match id)."""
    m = read_input(spark, data_dir, "soccer_matches")
    firsts = m.groupBy("league_id", "season").agg(F.min("id").alias("first_id"))
    return rank_within(firsts, "league_id", [F.asc("first_id")]).withColumn(
        "position", F.col("position").cast("int"))


# Reference SQL (DuckDB) for the league table, used to check the Spark job.
LEAGUE_STANDINGS_SQL = """
WITH firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY match_api_id ORDER BY id) AS rn FROM soccer_matches
  ) WHERE rn = 1
), m AS (
  SELECT * FROM firsts WHERE home_team_goal IS NOT NULL AND away_team_goal IS NOT NULL
), sides AS (
  SELECT league_id, season, home_team_api_id AS team_api_id, home_team_goal AS gf,
         away_team_goal AS ga, 1 AS home FROM m
  UNION ALL
  SELECT league_id, season, away_team_api_id, away_team_goal, home_team_goal, 0 FROM m
), agg AS (
  SELECT league_id, season, team_api_id, count(*) AS mp,
         sum(CASE WHEN gf > ga THEN 1 ELSE 0 END) AS w,
         sum(CASE WHEN gf = ga THEN 1 ELSE 0 END) AS d,
         sum(CASE WHEN gf < ga THEN 1 ELSE 0 END) AS l,
         sum(gf) AS gf, sum(ga) AS ga, sum(home) AS homes
  FROM sides GROUP BY league_id, season, team_api_id
), names AS (
  SELECT team_api_id, arg_min(team_long_name, id) AS team_long_name
  FROM soccer_teams GROUP BY team_api_id
), t AS (
  SELECT a.*, gf - ga AS gd, 3 * w + d AS points FROM agg a WHERE homes > 0
)
SELECT league_id, season,
       CAST(row_number() OVER (PARTITION BY league_id, season
            ORDER BY points DESC, gd DESC, gf DESC, ga DESC, t.team_api_id) AS INTEGER) AS position,
       t.team_api_id, n.team_long_name,
       CAST(mp AS INTEGER) AS mp, CAST(w AS INTEGER) AS w, CAST(d AS INTEGER) AS d,
       CAST(l AS INTEGER) AS l, CAST(gf AS INTEGER) AS gf, CAST(ga AS INTEGER) AS ga,
       CAST(gd AS INTEGER) AS gd, CAST(points AS INTEGER) AS points
FROM t LEFT JOIN names n ON n.team_api_id = t.team_api_id
"""

# Reference SQL (DuckDB) for the per-team season averages.
SEASON_TEAM_AVERAGES_SQL = f"""
WITH standings AS ({LEAGUE_STANDINGS_SQL})
SELECT league_id, team_api_id, count(*) AS seasons, avg(points) AS avg_points,
       avg(gf) AS avg_gf, avg(ga) AS avg_ga, avg(gd) AS avg_gd
FROM standings GROUP BY league_id, team_api_id
"""

# Reference SQL (DuckDB) for the series of the four best teams per league.
TEAM_SEASON_SERIES_SQL = f"""
WITH standings AS ({LEAGUE_STANDINGS_SQL}),
totals AS (
  SELECT league_id, team_api_id, sum(points) AS total FROM standings GROUP BY league_id, team_api_id
), chosen AS (
  SELECT league_id, team_api_id FROM (
    SELECT *, row_number() OVER (PARTITION BY league_id ORDER BY total DESC, team_api_id) AS r FROM totals
  ) WHERE r <= 4
)
SELECT s.league_id, s.team_api_id, s.season, s.position, s.points, s.gf, s.ga, s.gd
FROM standings s JOIN chosen c ON c.league_id = s.league_id AND c.team_api_id = s.team_api_id
"""

# Reference SQL (DuckDB) for per-league correlations of points with goals.
POINTS_GOALS_CORRELATION_SQL = f"""
WITH standings AS ({LEAGUE_STANDINGS_SQL}),
long AS (
  SELECT league_id, 'gf' AS regressor, CAST(gf AS DOUBLE) AS x, CAST(points AS DOUBLE) AS y FROM standings
  UNION ALL
  SELECT league_id, 'ga', CAST(ga AS DOUBLE), CAST(points AS DOUBLE) FROM standings
), s AS (
  SELECT league_id, regressor, count(*) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy,
         regr_sxy(y, x) AS sxy
  FROM long GROUP BY league_id, regressor
)
SELECT league_id, regressor, n,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS r
FROM s
"""

# Reference SQL (DuckDB) for the distinct seasons in order of first appearance.
DISTINCT_SEASONS_FIRST_SEEN_SQL = """
SELECT league_id, season, min(id) AS first_id,
       CAST(row_number() OVER (PARTITION BY league_id ORDER BY min(id)) AS INTEGER) AS position
FROM soccer_matches GROUP BY league_id, season
"""


def home_advantage(matches: DataFrame) -> DataFrame:
    """Per league and season: home wins, draws and away wins with their
    shares, and mean goals of home and away sides, over counted matches."""
    m = counted_matches(matches)
    g = m.groupBy("league_id", "season").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("home_team_goal") > F.col("away_team_goal")).alias("home_wins"),
        F.count_if(F.col("home_team_goal") == F.col("away_team_goal")).alias("draws"),
        F.count_if(F.col("home_team_goal") < F.col("away_team_goal")).alias("away_wins"),
        F.avg("home_team_goal").alias("home_goals_avg"), F.avg("away_team_goal").alias("away_goals_avg"))
    return g.select("league_id", "season", "matches", "home_wins", "draws", "away_wins",
                    (F.col("home_wins") / F.col("matches")).alias("home_win_share"),
                    (F.col("draws") / F.col("matches")).alias("draw_share"),
                    (F.col("away_wins") / F.col("matches")).alias("away_win_share"),
                    "home_goals_avg", "away_goals_avg")


def league_home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home and away results and goals per league and season."""
    return home_advantage(read_input(spark, data_dir, "soccer_matches"))


# Reference SQL (DuckDB) for home advantage per league and season.
LEAGUE_HOME_ADVANTAGE_SQL = """
WITH m AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY match_api_id ORDER BY id) AS rn FROM soccer_matches
  ) WHERE rn = 1 AND home_team_goal IS NOT NULL AND away_team_goal IS NOT NULL
)
SELECT league_id, season, count(*) AS matches,
       count(*) FILTER (WHERE home_team_goal > away_team_goal) AS home_wins,
       count(*) FILTER (WHERE home_team_goal = away_team_goal) AS draws,
       count(*) FILTER (WHERE home_team_goal < away_team_goal) AS away_wins,
       (count(*) FILTER (WHERE home_team_goal > away_team_goal)) / count(*) AS home_win_share,
       (count(*) FILTER (WHERE home_team_goal = away_team_goal)) / count(*) AS draw_share,
       (count(*) FILTER (WHERE home_team_goal < away_team_goal)) / count(*) AS away_win_share,
       avg(home_team_goal) AS home_goals_avg, avg(away_team_goal) AS away_goals_avg
FROM m GROUP BY league_id, season
"""
