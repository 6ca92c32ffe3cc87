"""Forecast of football matches from the attack and defence of their teams."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import keep_first
from tessera.sources.tables import read_input


def fit_goals(attacker: np.ndarray, defender: np.ndarray, at_home: np.ndarray, matches: np.ndarray, goals: np.ndarray,
              teams: int, tolerance: float = 1e-10) -> np.ndarray:
    """Base rate, home advantage, then each team's attack and defence, from goals of one team against another.

    Goals are Poisson with the log mean base + home advantage + attack - defence.  The
    result maximises the likelihood less half the sum of squared attacks and defences,
    by Newton steps that are solved with conjugate gradients: memory grows with the
    pairs of teams that have met, not with the square of the teams.
    """
    size = 2 + 2 * teams
    ridge = np.r_[0.0, 0.0, np.ones(2 * teams)]

    def log_means(v: np.ndarray) -> np.ndarray:
        return v[0] + v[1] * at_home + v[2:2 + teams][attacker] - v[2 + teams:][defender]

    def totals(w: np.ndarray) -> np.ndarray:
        return np.r_[w.sum(), w @ at_home, np.bincount(attacker, w, teams), -np.bincount(defender, w, teams)]

    def value(v: np.ndarray) -> float:
        eta = log_means(v)
        return float(goals @ eta - matches @ np.exp(eta) - ridge @ v ** 2 / 2)

    found = np.zeros(size)
    found[0] = np.log(goals.sum() / matches.sum())
    for _ in range(100):
        expected = matches * np.exp(log_means(found))
        slope = totals(goals - expected) - ridge * found
        scale = np.r_[expected.sum(), expected @ at_home, np.bincount(attacker, expected, teams), np.bincount(defender, expected, teams)] + ridge
        step, left = np.zeros(size), slope.copy()
        way = left / scale
        power = left @ way
        for _ in range(10 * size):
            if power <= 1e-24 * max(1.0, slope @ (slope / scale)):
                break
            bent = totals(expected * log_means(way)) + ridge * way
            far = power / (way @ bent)
            step, left = step + far * way, left - far * bent
            power, before = left @ (left / scale), power
            way = left / scale + power / before * way
        length, start = 1.0, value(found)
        while value(found + length * step) < start - 1e-9 * abs(start) and length > 1e-6:
            length /= 2
        found = found + length * step
        if np.abs(step).max() < tolerance:
            break
    return found


def win_chances(home: Column, away: Column) -> Column:
    """A struct of the chances that the home side scores more, as many, and fewer goals."""
    first, second = F.exp(-home), F.exp(-away)
    start = F.struct(first.alias("h"), second.alias("a"), first.alias("h_upto"), second.alias("a_upto"),
                     F.lit(0.0).alias("home"), (first * second).alias("draw"), F.lit(0.0).alias("away"))

    def add(s: Column, k: Column) -> Column:
        h, a = s["h"] * home / k, s["a"] * away / k
        return F.struct(h.alias("h"), a.alias("a"), (s["h_upto"] + h).alias("h_upto"), (s["a_upto"] + a).alias("a_upto"),
                        (s["home"] + h * s["a_upto"]).alias("home"), (s["draw"] + h * a).alias("draw"), (s["away"] + a * s["h_upto"]).alias("away"))

    # Beyond this many goals the chances are below the precision of doubles.
    most = F.greatest(home, away)
    return F.aggregate(F.sequence(F.lit(1), F.ceil(most + 12 * F.sqrt(most) + 30).cast("int")), start, add)


def match_forecast(matches: DataFrame) -> DataFrame:
    """Expected goals and chances of each match of the latest season, learned from all earlier seasons.

    Teams without earlier matches count as average.  Everything is NULL if the earlier
    matches hold no goal of a home side or none of an away side.
    """
    spark = matches.sparkSession
    once = keep_first(matches.select("id", "season", "match_api_id", "home_team_api_id", "away_team_api_id", "home_team_goal", "away_team_goal"),
                      "match_api_id", ["id"])
    latest = once.select(F.max("season")).scalar()
    met = (once.filter((F.col("season") < latest) & F.col("home_team_goal").isNotNull() & F.col("away_team_goal").isNotNull())
           .groupBy(F.col("home_team_api_id").alias("home"), F.col("away_team_api_id").alias("away"))
           .agg(F.count("*").alias("matches"), F.sum("home_team_goal").alias("home_goals"), F.sum("away_team_goal").alias("away_goals")).toPandas())
    strengths, shared = [], (None, None)
    if len(met) and met["home_goals"].sum() > 0 and met["away_goals"].sum() > 0:
        teams, number = np.unique(np.r_[met["home"], met["away"]], return_inverse=True)
        home, away = number[:len(met)], number[len(met):]
        fitted = fit_goals(np.r_[home, away], np.r_[away, home], np.repeat([1.0, 0.0], len(met)), np.tile(met["matches"].to_numpy(float), 2),
                           np.r_[met["home_goals"], met["away_goals"]].astype(float), len(teams))
        shared = tuple(fitted[:2].tolist())
        strengths = list(zip(teams.tolist(), fitted[2:2 + len(teams)].tolist(), fitted[2 + len(teams):].tolist()))
    known = spark.createDataFrame(strengths, "team long, attack double, defence double")
    rows = once.filter(F.col("season") == latest)
    for side in ("home", "away"):
        rows = rows.join(known.select(F.col("team").alias(f"{side}_team_api_id"), F.struct("attack", "defence").alias(side)), f"{side}_team_api_id", "left")

    def strength(name: str) -> Column:
        return F.coalesce(name, F.lit(0.0))

    base, advantage = (F.lit(v).cast("double") for v in shared)
    rows = rows.withColumns({"home_goals": F.exp(base + advantage + strength("home.attack") - strength("away.defence")),
                             "away_goals": F.exp(base + strength("away.attack") - strength("home.defence"))})
    rows = rows.withColumn("chances", win_chances(F.col("home_goals"), F.col("away_goals")))
    return rows.select("match_api_id", "home_team_api_id", "away_team_api_id", "home_goals", "away_goals",
                       F.col("chances.home").alias("p_home"), F.col("chances.draw").alias("p_draw"), F.col("chances.away").alias("p_away"))


def soccer_match_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of the latest season's matches in all leagues."""
    return match_forecast(read_input(spark, data_dir, "soccer_matches"))
