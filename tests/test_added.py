from tessera.plans import service_requests as sr
from tessera.plans import soccer
from tests.compare import assert_same


def test_resolution_by_type_matches_sql(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        assert_same(sr.service_resolution_by_type(spark, d), sr.SERVICE_RESOLUTION_BY_TYPE_SQL, d)


def test_home_advantage_matches_sql(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        assert_same(soccer.league_home_advantage(spark, d), soccer.LEAGUE_HOME_ADVANTAGE_SQL, d)


def test_no_show_by_history_matches_sql(spark, sf001, odd_dir):
    from tessera.plans import appointments as ap
    for d in (sf001, odd_dir):
        assert_same(ap.no_show_by_patient_history(spark, d), ap.NO_SHOW_BY_PATIENT_HISTORY_SQL, d)


def test_row_number_within_equals_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tessera.operators.relational import row_number_within
    # one hot group holding most rows, plus small groups
    df = spark.range(0, 3000).select(F.when(F.col("id") % 10 < 8, F.lit(0)).otherwise(F.col("id") % 7).alias("g"),
                                     ((F.col("id") * 37) % 3000).alias("o"))
    got = row_number_within(df, ["g"], ["o"], "rn", partitions=6)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy("o")))
    assert sorted(got.collect()) == sorted(want.collect())
