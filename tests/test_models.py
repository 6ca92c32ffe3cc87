"""Regressions with several inputs, against general solvers and simple baselines."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.stats import logit_glm
from tessera.plans import appointments, experiment


def log_loss(rows, chances):
    return -np.mean([np.log(p if r.no_show else 1 - p) for r, p in zip(rows, chances)])


@pytest.mark.parametrize("size, factor", [("sf0.01", 1.05), ("sf0.1", 1.0), ("odd", 1.05)])
def test_forecast_beats_the_earlier_rate(spark, data_root, size, factor):
    rows = appointments.no_show_forecast(spark, f"{data_root}/{size}").collect()
    start = min(r.appointment_date for r in rows).replace(day=1)
    feats = appointments.appointment_features(spark, f"{data_root}/{size}")
    rate = feats.filter(F.col("appointment_at") < F.lit(start)).agg(F.avg("no_show")).first()[0]
    assert len(rows) == feats.filter(F.col("appointment_at") >= F.lit(start)).count()
    assert all(0 < r.no_show_probability < 1 for r in rows)
    known = [r for r in rows if r.no_show is not None]
    assert log_loss(known, [r.no_show_probability for r in known]) <= factor * log_loss(known, [rate] * len(known))


def test_forecast_without_both_outcomes(spark, sf0001):
    feats = appointments.appointment_features(spark, sf0001)
    kept = appointments.forecast(feats.withColumn("no_show", F.lit(0))).collect()
    assert kept and len({r.no_show_probability for r in kept}) == 1 and 0 < kept[0].no_show_probability < 0.5
    first = appointments.forecast(feats, "1900-01-01").collect()
    assert len(first) == feats.count() and {r.no_show_probability for r in first} == {0.5}


def test_interaction_equals_a_general_solver(spark, sf001):
    joined = experiment.with_countries(experiment.clean(experiment.read_input(spark, sf001, "ab_exposures")), experiment.read_input(spark, sf001, "ab_countries"))
    rows = joined.filter(F.col("country").isin("CA", "UK", "US")).select(
        "converted", (F.col("landing_page") == "new_page").cast("int").alias("ab_page"), (F.col("country") == "CA").cast("int").alias("CA"),
        (F.col("country") == "US").cast("int").alias("US")).withColumns({"page_ca": F.expr("ab_page * CA"), "page_us": F.expr("ab_page * US")})
    wanted = {r.term.replace("page_ca", "ab_page:CA").replace("page_us", "ab_page:US"): r
              for r in logit_glm(rows, "converted", ["ab_page", "CA", "US", "page_ca", "page_us"]).collect()}
    found = {r.term: r for r in experiment.experiment_interaction(spark, sf001).collect()}
    assert found.keys() == wanted.keys()
    for term, row in found.items():
        for column in ("coef", "std_err", "z", "p_value"):
            assert row[column] == pytest.approx(wanted[term][column], rel=1e-4, abs=1e-6)


def gain_by_newton(cells):
    """Twice the log likelihood lost when countries share one page effect, fitted by Newton's method."""
    x = np.array([[1, page, country == 1, country == 2] for country in range(3) for page in range(2)], float)
    n, k, beta = cells.sum(2).ravel(), cells[:, :, 1].ravel(), np.zeros(4)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.solve((x.T * (n * p * (1 - p))) @ x, x.T @ (k - n * p))

    def log_likelihood(p):
        return (k * np.log(p) + (n - k) * np.log(1 - p)).sum()

    return 2 * (log_likelihood(k / n) - log_likelihood(p))


def test_interaction_statistic():
    additive = np.array([[[80.0, 20.0], [60.0, 30.0]], [[40.0, 10.0], [20.0, 10.0]], [[8.0, 2.0], [4.0, 2.0]]])
    assert experiment.interaction_statistic(additive) == pytest.approx(0, abs=1e-6)
    mixed = additive * [[[1, 1], [1, 3]], [[1, 1], [2, 1]], [[1, 4], [1, 1]]]
    assert experiment.interaction_statistic(mixed) == pytest.approx(gain_by_newton(mixed), rel=1e-6)
    empty = additive.copy()
    empty[0, 0] = 0
    assert experiment.interaction_statistic(empty) is None
    never = additive.copy()
    never[:, 0, 1] = 0
    assert experiment.interaction_statistic(never) == pytest.approx(0, abs=1e-3)


def test_interaction_of_cells_with_one_outcome(spark):
    rows = [("UK", page, k % 2) for page in ("old_page", "new_page") for k in range(8)] + [("CA", "old_page", 0), ("FR", "old_page", 1)]
    found = {r.term: r for r in experiment.interaction_logit(spark.createDataFrame(rows, "country string, landing_page string, converted int")).collect()}
    assert found["ab_page"].coef == 0 and found["CA"].coef is None and found["ab_page:US"].p_value is None
    assert all(r.n_obs == 17 and r.lr_statistic is None for r in found.values())
