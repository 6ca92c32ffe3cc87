import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import match_forecast as mf
from tessera.sources.tables import read_input


def test_fit_solves_the_score_equations():
    rng = np.random.default_rng(3)
    attacker, defender = rng.integers(0, 9, 200), rng.integers(0, 9, 200)
    at_home, matches = rng.integers(0, 2, 200).astype(float), rng.integers(1, 4, 200).astype(float)
    goals = rng.poisson(1.4 * matches).astype(float)
    v = mf.fit_goals(attacker, defender, at_home, matches, goals, 10)
    left = goals - matches * np.exp(v[0] + v[1] * at_home + v[2:12][attacker] - v[12:][defender])
    assert abs(left.sum()) < 1e-7 and abs(left @ at_home) < 1e-7
    for team in range(10):
        assert left[attacker == team].sum() == pytest.approx(v[2 + team], abs=1e-7)
        assert -left[defender == team].sum() == pytest.approx(v[12 + team], abs=1e-7)
    assert v[11] == v[21] == 0  # the tenth team never played


def test_chances(spark):
    pairs = [(1.5, 1.1), (0.01, 6.0), (40.0, 38.0)]
    for row in spark.createDataFrame(pairs, "h double, a double").select("h", "a", mf.win_chances(F.col("h"), F.col("a")).alias("c")).collect():
        poisson = lambda mean: np.array([math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in range(150)])
        both = np.outer(poisson(row["h"]), poisson(row["a"]))
        assert (row["c"]["home"], row["c"]["draw"], row["c"]["away"]) == pytest.approx((np.tril(both, -1).sum(), np.trace(both), np.triu(both, 1).sum()), abs=1e-12)


def test_latest_season_teaches_nothing(spark, sf0001, odd_dir):
    for d in (sf0001, odd_dir):
        matches = read_input(spark, d, "soccer_matches")
        latest = matches.agg(F.max("season")).first()[0]
        rows = mf.match_forecast(matches).collect()
        assert len(rows) == matches.filter(F.col("season") == latest).select("match_api_id").distinct().count()
        assert all(abs(r["p_home"] + r["p_draw"] + r["p_away"] - 1) < 1e-12 for r in rows)
        blank = matches.withColumns({c: F.when(F.col("season") != latest, F.col(c)) for c in ("home_team_goal", "away_team_goal")})
        again = {r["match_api_id"]: r["home_goals"] for r in mf.match_forecast(blank).collect()}
        assert all(again[r["match_api_id"]] == pytest.approx(r["home_goals"], rel=1e-9) for r in rows)


def test_without_earlier_goals(spark, sf0001):
    matches = read_input(spark, sf0001, "soccer_matches")
    rows = mf.match_forecast(matches.withColumn("away_team_goal", F.lit(0))).collect()
    assert rows and all(r["home_goals"] is None and r["p_draw"] is None for r in rows)
    assert mf.match_forecast(matches.limit(0)).count() == 0
