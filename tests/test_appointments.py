from pyspark.sql import functions as F

from tessera.plans import appointments as ap
from tests.compare import assert_same, assert_within_rank_error


def _raw(spark, rows):
    return spark.createDataFrame(rows, ap.read_input.__globals__["INPUT_SCHEMAS"]["appointments"])


def test_feature_edges(spark):
    base = ["1.0", 1, "F", None, None, 30, "X", 0, 0, 0, 0, 0, 0, "No"]
    cases = [  # (scheduled, appointment, age) -> expected (days, group, generation)
        ("2016-04-29T18:38:08Z", "2016-04-28T00:00:00Z", -1, (-1, None, 0)),
        ("2016-04-29T23:59:59Z", "2016-04-29T00:00:00Z", 9, (0, "A: Same Day", 0)),
        ("2016-04-29T08:00:00Z", "2016-05-02T00:00:00Z", 10, (3, "B: 1-3 Days", 1)),
        ("2016-04-29T08:00:00Z", "2016-05-03T00:00:00Z", 115, (4, "C: 4-7 Days", 9)),
        ("2016-04-01T08:00:00Z", "2016-04-15T00:00:00Z", None, (14, "D: 8-14 Days", None)),
        ("2016-04-01T08:00:00Z", "2016-04-16T00:00:00Z", 5, (15, "E: 14-30 Days", 0)),
        ("2016-01-01T08:00:00Z", "2016-07-19T00:00:00Z", 5, (200, "F: 31+ Days", 0)),
        ("2016-01-01T08:00:00Z", "2016-07-20T00:00:00Z", 5, (201, None, 0)),
    ]
    rows = []
    for i, (s, a, age, _) in enumerate(cases):
        r = list(base)
        r[1], r[3], r[4], r[5] = i, s, a, age
        rows.append(tuple(r))
    got = {r.appointment_id: r for r in ap.features(_raw(spark, rows)).collect()}
    for i, (_, _, _, exp) in enumerate(cases):
        assert (got[i].days_between, got[i].days_between_group, got[i].generation) == exp
    assert got[1].scheduled_hour == 23


def test_features_match_sql(spark, sf001):
    assert_same(ap.appointment_features(spark, sf001), ap.APPOINTMENT_FEATURES_SQL, sf001)


def test_reports_match_sql(spark, sf001, odd_dir):
    for d in (sf001, odd_dir):
        assert_same(ap.no_show_report(spark, d), ap.NO_SHOW_REPORT_SQL, d)
        assert_same(ap.lead_time_bucket_counts(spark, d), ap.LEAD_TIME_BUCKET_COUNTS_SQL, d)
        assert_same(ap.appointment_describe(spark, d), ap.APPOINTMENT_DESCRIBE_SQL, d)
        assert_same(ap.appointment_distinct_counts(spark, d), ap.APPOINTMENT_DISTINCT_COUNTS_SQL, d)
        assert_same(ap.lead_time_histogram(spark, d), ap.LEAD_TIME_HISTOGRAM_SQL, d)


def test_report_law(spark, odd_dir):
    rep = ap.no_show_report(spark, odd_dir)
    feats = ap.appointment_features(spark, odd_dir)
    for factor in ap.REPORT_FACTORS:
        total = rep.filter(F.col("factor") == factor).agg(F.sum("appointments")).first()[0]
        assert total == feats.filter(F.col(factor).isNotNull()).count()


def test_approx_quartiles_within_rank_error(spark, sf001):
    import numpy as np
    raw = ap.read_input(spark, sf001, "appointments").toPandas()
    for r in ap.appointment_describe_approx(spark, sf001).collect():
        vals = np.sort(raw[r.column_name].dropna().to_numpy(float))
        n = len(vals)
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert_within_rank_error(vals, q, p)
