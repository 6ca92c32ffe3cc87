import numpy as np
from pyspark.sql import functions as F

from tessera.plans import survey as sv
from tests.compare import assert_same, assert_within_rank_error


def test_queries_match_sql(spark, sf001, odd_dir):
    pairs = [
        (sv.job_interest_frequencies, sv.JOB_INTEREST_FREQUENCIES_SQL),
        (sv.interest_option_counts, sv.INTEREST_OPTION_COUNTS_SQL),
        (sv.web_or_mobile_share, sv.WEB_OR_MOBILE_SHARE_SQL),
        (sv.survey_country_shares, sv.SURVEY_COUNTRY_SHARES_SQL),
        (sv.monthly_spend_by_country, sv.MONTHLY_SPEND_BY_COUNTRY_SQL),
        (sv.spend_box_stats, sv.SPEND_BOX_STATS_SQL),
        (sv.market_report, sv.MARKET_REPORT_SQL),
    ]
    for d in (sf001, odd_dir):
        for fn, sql in pairs:
            assert_same(fn(spark, d), sql, d)


def test_percentages_sum_to_100(spark, odd_dir):
    for fn in (sv.job_interest_frequencies, sv.survey_country_shares, sv.interest_option_counts):
        assert abs(fn(spark, odd_dir).agg(F.sum("percentage")).first()[0] - 100) < 1e-9


def test_option_count_edges(spark):
    from tessera.functions.scalar import option_count
    df = spark.createDataFrame([("a",), ("a, b",), ("a,b,",), (" a,b",)], "s string")
    assert [r[0] for r in df.select(option_count("s")).collect()] == [1, 2, 3, 2]


def test_exact_country_match(spark, scratch):
    # made-up survey rows for the test
    rows = [("1", None, None, "India", "Web Developer", 10.0, 0.0),
            ("2", None, None, "British Indian Ocean Territory", "Web Developer", 99.0, 1.0)]
    path = f"{scratch}/survey_responses.parquet"
    spark.createDataFrame(rows, sv.read_input.__globals__["INPUT_SCHEMAS"]["survey_responses"]).write.parquet(path)
    out = {r.country: r for r in sv.monthly_spend_by_country(spark, scratch).collect()}
    assert out["India"].respondents == 1 and out["India"].mean_monthly_spend == 10.0
    assert out["Canada"].respondents == 0 and out["Canada"].mean_monthly_spend is None


def test_approx_box_stats_within_rank_error(spark, sf001):
    sp = sv._spenders(spark, sf001, sv.DEFAULT_COUNTRIES).toPandas()
    for r in sv.spend_box_stats_approx(spark, sf001).collect():
        vals = np.sort(sp[sp.country == r.country].money_per_month.to_numpy())
        n = len(vals)
        assert r.n == n
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert_within_rank_error(vals, q, p)
