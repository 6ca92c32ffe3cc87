from pyspark.sql import functions as F

from tessera.plans import soccer
from tests.compare import assert_same


def test_hand_worked_table(spark):
    matches = spark.createDataFrame(
        [(1, 1, 1, "2020/2021", 1, "", 101, 1, 2, 2, 0),
         (2, 1, 1, "2020/2021", 1, "", 102, 2, 3, 1, 1),
         (3, 1, 1, "2020/2021", 1, "", 103, 3, 1, 0, 1),
         # a repeated listing of match 101 under a new id counts once
         (4, 1, 1, "2020/2021", 1, "", 101, 1, 2, 2, 0),
         # an unscored match is left out
         (5, 1, 1, "2020/2021", 1, "", 104, 1, 3, None, None)],
        "id long, country_id long, league_id long, season string, stage int, date string, "
        "match_api_id long, home_team_api_id long, away_team_api_id long, home_team_goal int, away_team_goal int")
    teams = spark.createDataFrame([(1, 1, None, "A", "A"), (2, 2, None, "B", "B"), (3, 3, None, "C", "C")],
                                  "id long, team_api_id long, team_fifa_api_id long, team_long_name string, team_short_name string")
    rows = soccer.standings(matches, teams).orderBy("position").collect()
    got = [(r.position, r.team_long_name, r.mp, r.w, r.d, r.l, r.gf, r.ga, r.gd, r.points) for r in rows]
    assert got == [(1, "A", 2, 2, 0, 0, 3, 0, 3, 6), (2, "C", 2, 0, 1, 1, 1, 2, -1, 1),
                   (3, "B", 2, 0, 1, 1, 1, 3, -2, 1)]


def test_away_only_team_not_listed(spark):
    matches = spark.createDataFrame(
        [(1, 1, 1, "s", 1, "", 1, 1, 2, 1, 0)],
        "id long, country_id long, league_id long, season string, stage int, date string, "
        "match_api_id long, home_team_api_id long, away_team_api_id long, home_team_goal int, away_team_goal int")
    teams = spark.createDataFrame([], "id long, team_api_id long, team_fifa_api_id long, team_long_name string, team_short_name string")
    rows = soccer.standings(matches, teams).collect()
    assert [r.team_api_id for r in rows] == [1]
    assert rows[0].team_long_name is None


def test_standings_match_sql(spark, sf001):
    assert_same(soccer.league_standings(spark, sf001), soccer.LEAGUE_STANDINGS_SQL, sf001)


def test_standings_laws(spark, odd_dir):
    t = soccer.league_standings(spark, odd_dir)
    assert t.filter(F.col("mp") != F.col("w") + F.col("d") + F.col("l")).count() == 0
    assert t.groupBy("league_id", "season", "team_api_id").count().filter("count > 1").count() == 0


def test_derived_tables_match_sql(spark, sf001):
    assert_same(soccer.season_team_averages(spark, sf001), soccer.SEASON_TEAM_AVERAGES_SQL, sf001)
    assert_same(soccer.team_season_series(spark, sf001), soccer.TEAM_SEASON_SERIES_SQL, sf001)
    assert_same(soccer.points_goals_correlation(spark, sf001), soccer.POINTS_GOALS_CORRELATION_SQL, sf001)
    assert_same(soccer.distinct_seasons_first_seen(spark, sf001), soccer.DISTINCT_SEASONS_FIRST_SEEN_SQL, sf001)


def test_ols_against_numpy(spark, sf001):
    import numpy as np
    table = soccer.league_standings(spark, sf001).toPandas()
    fits = {(r.league_id, r.regressor): r for r in soccer.points_goals_ols(spark, sf001).collect()}
    for (league, reg), r in fits.items():
        part = table[table.league_id == league]
        x, y = part[reg].to_numpy(float), part["points"].to_numpy(float)
        n = len(x)
        slope, intercept = np.polyfit(x, y, 1)
        resid = y - (intercept + slope * x)
        s2 = resid @ resid / (n - 2)
        se = np.sqrt(s2 / ((x - x.mean()) @ (x - x.mean())))
        assert np.isclose(r.slope, slope) and np.isclose(r.intercept, intercept)
        assert np.isclose(r.se_slope, se)
        assert np.isclose(r.r2, np.corrcoef(x, y)[0, 1] ** 2)
        # two-sided t p-value by numeric integration of the t density
        t, df = abs(r.t_slope), n - 2
        grid = np.linspace(t, t + 200, 400001)
        from math import gamma, pi, sqrt
        dens = gamma((df + 1) / 2) / (sqrt(df * pi) * gamma(df / 2)) * (1 + grid ** 2 / df) ** (-(df + 1) / 2)
        assert np.isclose(r.p_slope, 2 * np.trapezoid(dens, grid), rtol=1e-4, atol=1e-12)


def test_fitted_residuals_sum_to_zero(spark, sf001):
    f = soccer.points_fitted(spark, sf001)
    sums = f.groupBy("league_id").agg(F.sum("residual").alias("s")).collect()
    assert all(abs(r.s) < 1e-6 for r in sums)


def test_t_p_value_for_large_degrees_of_freedom(spark):
    from statistics import NormalDist

    from tessera.functions.distributions import student_t_two_sided_p
    df = spark.createDataFrame([(2.0, 1e6)], "t double, df double")
    p = df.select(student_t_two_sided_p("t", "df")).first()[0]
    normal = 2 * (1 - NormalDist().cdf(2.0))
    # first-order correction of the t tail over the normal tail: 2 phi(t) (t^3 + t) / (4 df)
    correction = 2 * NormalDist().pdf(2.0) * (8 + 2) / 4e6
    assert abs(p - (normal + correction)) < 1e-9
