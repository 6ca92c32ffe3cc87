"""Cases that depend on many rows, stored tables or extreme values."""

import math

import pytest
from pyspark.sql import functions as F

from tessera.functions.distributions import normal_cdf
from tessera.operators.aggregates import exact_quantiles
from tessera.operators.relational import assign_ids, row_number_within
from tessera.operators.stats import ols_by_group
from tessera.plans import experiment, games


@pytest.fixture(params=["true", "false"])
def exchange_reuse(spark, request):
    spark.conf.set("spark.sql.exchange.reuse", request.param)
    yield
    spark.conf.unset("spark.sql.exchange.reuse")


def test_numbering_is_dense_for_many_rows(spark, exchange_reuse):
    rows = spark.range(400_000).select(F.xxhash64("id").alias("key"), (F.col("id") % 3).alias("part"), F.col("id").alias("extra"))
    ids = assign_ids(rows, ["key"], "number").agg(
        F.countDistinct("number").alias("n"), F.min("number").alias("low"), F.max("number").alias("high"), F.sum("extra").alias("sum")).first()
    assert (ids["n"], ids["low"], ids["high"], ids["sum"]) == (400_000, 1, 400_000, 400_000 * 399_999 // 2)
    within = row_number_within(rows, ["part"], ["key"], "place").groupBy("part").agg(
        F.countDistinct("place").alias("n"), F.max("place").alias("high"), F.count("*").alias("rows")).collect()
    assert sorted(r["rows"] for r in within) == [133_333, 133_333, 133_334]
    assert all(r["n"] == r["high"] == r["rows"] for r in within)


def test_quantiles_of_many_values(spark, exchange_reuse):
    rows = spark.range(300_001).select(F.lit("a").alias("g"), F.col("id").cast("double").alias("v"))
    found = exact_quantiles(rows, ["g"], "v", [0.25, 0.5], ["q1", "q2"]).first()
    assert (found["q1"], found["q2"], found["n"]) == (75_000.0, 150_000.0, 300_001)


def test_normal_tails(spark):
    points = [-30.0, -12.0, -9.0, -8.0, -6.0, -4.0, -3.9, 0.0, 4.1, 9.0]
    rows = spark.createDataFrame([(x,) for x in points], "x double").select("x", normal_cdf("x").alias("p")).collect()
    for row in rows:
        assert row["p"] == pytest.approx(math.erfc(-row["x"] / math.sqrt(2)) / 2, rel=1e-9)


def test_perfect_fits_have_no_t_value(spark):
    rows = spark.range(3000).select((F.col("id") % 300).alias("g"), (F.rand(1) * 100).alias("x"))
    rows = rows.withColumn("y", F.col("x") * (F.col("g") + 1) / 7 + F.col("g") / 3)
    assert ols_by_group(rows, ["g"], "y", "x").filter("t_slope is not null or p_slope is not null").count() == 0


def test_experiment_with_an_empty_arm(spark):
    cleaned = spark.createDataFrame([("old_page", 1), ("old_page", 0)], "landing_page string, converted int")
    row = experiment.bootstrap(cleaned, 100).first()
    assert row["observed_diff"] is None


def test_games_load_into_a_stored_table(spark, sf0001, scratch):
    first = games.game_table(spark, sf0001, f"{scratch}/game").count()
    assert games.game_table(spark, sf0001, f"{scratch}/game").count() == first
    people = games.person_table(spark, sf0001, f"{scratch}/person").count()
    assert games.person_table(spark, sf0001, f"{scratch}/person").count() == people
