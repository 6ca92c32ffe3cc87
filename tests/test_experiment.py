import math

import numpy as np
from pyspark.sql import functions as F

from tessera.operators.stats import logit_glm
from tessera.plans import experiment as ex
from tests.compare import assert_same

SCHEMA = "seq long, user_id long, timestamp timestamp_ntz, group string, landing_page string, converted int"


def test_cleaning_edge_cases(spark):
    import datetime as dt
    t = dt.datetime(2025, 3, 1)
    rows = [(1, 10, t, "control", "new_page", 1),      # misaligned
            (2, 10, t, "treatment", "new_page", 0),
            (3, 10, t, "treatment", "new_page", 1),    # repeat of user 10
            (4, 11, t, None, "old_page", 1),           # NULL arm
            (5, 12, t, "control", "old_page", 0),
            (6, 13, t, "treatment", "old_page", 0)]    # misaligned
    df = spark.createDataFrame(rows, SCHEMA)
    cleaned = ex.clean(df).orderBy("seq").collect()
    assert [r.seq for r in cleaned] == [2, 5]
    assert ex.duplicates(ex.aligned_exposures(df), "user_id", "seq").collect()[0].seq == 3
    z = ex.ztest(ex.clean(df)).first()
    assert z.n_old == 1 and z.n_new == 1


def test_queries_match_sql(spark, sf001, odd_dir):
    pairs = [
        (ex.experiment_clean_exposures, ex.EXPERIMENT_CLEAN_EXPOSURES_SQL),
        (ex.experiment_misaligned_counts, ex.EXPERIMENT_MISALIGNED_COUNTS_SQL),
        (ex.experiment_repeated_users, ex.EXPERIMENT_REPEATED_USERS_SQL),
        (ex.conversion_summary, ex.CONVERSION_SUMMARY_SQL),
        (ex.conversion_ztest, ex.CONVERSION_ZTEST_SQL),
        (ex.conversion_ztest_by_country, ex.CONVERSION_ZTEST_BY_COUNTRY_SQL),
        (ex.conversion_logit, ex.CONVERSION_LOGIT_SQL),
        (ex.country_conversion_logit, ex.COUNTRY_CONVERSION_LOGIT_SQL),
        (ex.country_conversion_rates, ex.COUNTRY_CONVERSION_RATES_SQL),
    ]
    for d in (sf001, odd_dir):
        for fn, sql in pairs:
            assert_same(fn(spark, d), sql, d)


def test_laws(spark, odd_dir):
    c = ex.experiment_clean_exposures(spark, odd_dir)
    assert c.count() == c.select("user_id").distinct().count()
    assert c.filter(~ex.is_aligned()).count() == 0
    s = ex.conversion_summary(spark, odd_dir)
    assert abs(s.agg(F.sum("traffic_share")).first()[0] - 1) < 1e-12


def test_ztest_p_value_matches_normal_cdf(spark, sf001):
    from statistics import NormalDist
    r = ex.conversion_ztest(spark, sf001).first()
    assert math.isclose(r.p_value, NormalDist().cdf(r.z), rel_tol=1e-12)
    assert math.isclose(r.critical_value, 1.6448536269514722)


def test_logit_closed_form_matches_iterative_fit(spark, sf001):
    cleaned = ex._clean(spark, sf001).withColumn(
        "ab_page", (F.col("landing_page") == "new_page").cast("double"))
    glm = {r.term: r for r in logit_glm(cleaned, "converted", ["ab_page"]).collect()}
    closed = {r.term: r for r in ex.page_logit(ex._clean(spark, sf001)).collect()}
    for term in ("intercept", "ab_page"):
        assert math.isclose(glm[term].coef, closed[term].coef, rel_tol=1e-6)
        assert math.isclose(glm[term].std_err, closed[term].std_err, rel_tol=1e-5)


def test_country_logit_without_intercept(spark, sf001):
    joined = ex.with_countries(ex._clean(spark, sf001), ex.read_input(spark, sf001, "ab_countries"))
    no_int = {r.term: r for r in ex.country_logit(joined, intercept=False).collect()}
    rates = {r.country: r.c / r.n for r in joined.groupBy("country").agg(
        F.count("*").alias("n"), F.sum("converted").alias("c")).collect()}
    for c in ("CA", "UK", "US"):
        assert math.isclose(no_int[c].coef, math.log(rates[c] / (1 - rates[c])), rel_tol=1e-12)
    with_int = {r.term: r for r in ex.country_logit(joined).collect()}
    assert math.isclose(with_int["CA"].coef, no_int["CA"].coef - no_int["US"].coef, rel_tol=1e-12)


def test_bootstrap_close_to_exact(spark, sf001):
    from statistics import NormalDist
    z = ex.conversion_ztest(spark, sf001).first()
    b = ex.conversion_bootstrap(spark, sf001, replicates=4000, seed=7).first()
    again = ex.conversion_bootstrap(spark, sf001, replicates=4000, seed=7).first()
    assert b == again
    sd = math.sqrt(z.p_pooled * (1 - z.p_pooled) * (1 / z.n_new + 1 / z.n_old))
    assert abs(b.null_sd / sd - 1) < 0.05
    assert math.isclose(b.observed_diff, z.p_new - z.p_old, rel_tol=1e-12)
    assert abs(b.p_value - (1 - NormalDist(0, sd).cdf(b.observed_diff))) < 0.03
    assert b.replicates == 4000


def test_report_has_all_segments(spark, sf001):
    rep = ex.experiment_report(spark, sf001, replicates=500).collect()
    segs = {r.segment for r in rep}
    assert "all" in segs and {"US", "UK", "CA"} <= segs
