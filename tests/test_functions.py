import datetime as dt

from pyspark.sql import functions as F

from tessera.functions import scalar as sc
from tessera.operators.relational import one_hot, union_distinct


def test_scalar_functions(spark):
    df = spark.createDataFrame([("ABC", 20160405, 0, 6.0, "Yes", 0.0, 10.0, "a,b,")],
                               "h string, d int, n int, pos double, ns string, months double, money double, opts string")
    r = df.select(
        sc.concat_key("h", "d", "n").alias("key"),
        sc.concat_key("h", F.lit(None), "n").alias("null_key"),
        sc.coded("D", "pos").alias("code"),
        sc.recode("ns", {"Yes": 1, "No": 0}).alias("flag"),
        sc.per_period("money", "months").alias("per_month"),
        sc.option_count("opts").alias("options"),
        sc.matches_any(F.lit("Full-Stack Web Developer"), ["Web Developer", "Mobile Developer"]).alias("hit"),
        sc.format_url("https://example.test/search?q=%s", F.lit("Tom & Jerry")).alias("url"),
    ).first()
    assert (r.key, r.null_key, r.code, r.flag, r.per_month, r.options, r.hit) == \
        ("ABC201604050", None, "D6", 1, 10.0, 3, True)
    assert r.url == "https://example.test/search?q=Tom+%26+Jerry"


def test_strict_recode_fails_on_unmapped(spark):
    import pytest
    df = spark.createDataFrame([("Maybe",)], "v string")
    with pytest.raises(Exception):
        df.select(sc.recode("v", {"Yes": 1}, strict=True)).collect()


def test_parse_iso_and_days(spark):
    df = spark.createDataFrame([("2016-04-29T18:38:08Z", "2016-04-30T00:00:00Z")], "a string, b string")
    r = df.select(sc.parse_iso("a").alias("a"), sc.days_between(sc.parse_iso("a"), sc.parse_iso("b")).alias("d")).first()
    assert r.a == dt.datetime(2016, 4, 29, 18, 38, 8) and r.d == 1


def test_malformed_timestamp_fails(spark):
    import pytest
    df = spark.createDataFrame([("29/04/2016",)], "a string")
    with pytest.raises(Exception):
        df.select(sc.parse_iso("a")).collect()


def test_one_hot_and_union_distinct(spark):
    df = spark.createDataFrame([("US",), ("CA",), (None,)], "c string")
    rows = one_hot(df, "c", ["CA", "UK", "US"]).collect()
    assert [(r.CA, r.UK, r.US) for r in rows] == [(0, 0, 1), (1, 0, 0), (0, 0, 0)]
    assert union_distinct(df, df).count() == 3
