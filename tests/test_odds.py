import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.stats import fit_counts_logit, logit_glm
from tessera.plans import appointments as ap


def test_counts_equal_single_rows(spark, sf0001):
    feats = ap.appointment_features(spark, sf0001).dropna(subset=["no_show", *ap.ODDS_FACTORS])
    factors = ["gender", "sms_received", "days_between_group"]
    odds = {(r["factor"], r["level"]): r for r in ap.odds_by_factors(feats, factors).collect()}
    terms = [k for k, r in odds.items() if r["p_value"] is not None]
    rows = feats.select("no_show", *[(F.col(f).cast("string") == level).cast("double").alias(f"t{i}") for i, (f, level) in enumerate(terms)])
    for row in logit_glm(rows, "no_show", [f"t{i}" for i in range(len(terms))]).filter("term != 'intercept'").collect():
        mine = odds[terms[int(row["term"][1:])]]
        assert np.log(mine["odds_ratio"]) == pytest.approx(row["coef"], abs=1e-6)
        assert mine["p_value"] == pytest.approx(row["p_value"], abs=1e-6)
        assert np.log(mine["ci_high"] / mine["ci_low"]) == pytest.approx(2 * 1.959964 * row["std_err"], rel=1e-5)


def test_each_factor_counts_every_appointment(spark, sf0001, odd_dir):
    for d in (sf0001, odd_dir):
        rows = ap.no_show_odds(spark, d).groupBy("factor").agg(F.sum("appointments").alias("n"), F.count_if(F.col("odds_ratio") == 1).alias("bases")).collect()
        assert len(rows) == 9 and len({r["n"] for r in rows}) == 1
    assert ap.odds_by_factors(ap.appointment_features(spark, odd_dir).limit(0)).count() == 0


def test_unbounded_and_repeated_inputs():
    # Columns: intercept, x, y.  Everyone with y misses: y grows without bound, x keeps its limit.
    inputs = np.array([[1, 0, 0], [1, 1, 0], [1, 0, 1], [1, 1, 1]], float)
    n, missed = np.array([10, 20, 5, 5.0]), np.array([5, 5, 5, 5.0])
    coef, error = fit_counts_logit(inputs, n, missed)
    assert coef[:2] == pytest.approx([0, np.log(5 / 15)], abs=1e-9) and np.isnan(coef[2]) and np.isnan(error[2])
    assert error[1] == pytest.approx(np.sqrt(2 / 5 + 1 / 5 + 1 / 15))
    # A repeated column isn't unique; the other column is.
    coef, _ = fit_counts_logit(inputs[:2][:, [0, 1, 1]], n[:2], missed[:2])
    assert np.isnan(coef).tolist() == [False, True, True]
    # Nobody misses: nothing is determined.
    assert np.isnan(fit_counts_logit(inputs, n, 0 * n)[0]).all()
