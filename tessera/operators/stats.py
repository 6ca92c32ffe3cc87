"""Statistical operators: proportion tests, resampling, logistic and least
squares fits, correlation.

Everything that touches rows is a grouped aggregate; only per-group
statistics (a handful of numbers) are combined afterwards, still as Column
expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.distributions import (normal_cdf, normal_quantile,
                                             student_t_two_sided_p)

Z_975 = 1.959963984540054


def _cols(names: str | Sequence[str] | None) -> list[str]:
    if names is None:
        return []
    return [names] if isinstance(names, str) else list(names)


def _safe_div(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def proportion_ztest(counts: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Pooled two-proportion z-test from per-group counts.

    ``counts`` holds n_old, n_new, conv_old, conv_new (plus any key columns).
    z = (p_old - p_new) / sqrt(p (1 - p) (1/n_old + 1/n_new)); the one-sided
    p-value is the normal CDF of z, small when the new rate is higher.
    Undefined statistics are NULL.
    """
    p_old = _safe_div(F.col("conv_old").cast("double"), F.col("n_old").cast("double"))
    p_new = _safe_div(F.col("conv_new").cast("double"), F.col("n_new").cast("double"))
    n = F.col("n_old") + F.col("n_new")
    pooled = _safe_div((F.col("conv_old") + F.col("conv_new")).cast("double"), n.cast("double"))
    out = counts.withColumns({"p_old": p_old, "p_new": p_new, "p_pooled": pooled})
    var = (F.col("p_pooled") * (1 - F.col("p_pooled"))
           * (_safe_div(F.lit(1.0), F.col("n_old").cast("double")) + _safe_div(F.lit(1.0), F.col("n_new").cast("double"))))
    z = F.when(var > 0, (F.col("p_old") - F.col("p_new")) / F.sqrt(var))
    out = out.withColumn("z", z).withColumn("p_value", normal_cdf("z"))
    return out.withColumns({
        "alpha": F.lit(float(alpha)),
        "critical_value": F.lit(normal_quantile(1 - alpha)),
        "reject": F.col("p_value") < F.lit(float(alpha)),
    })


def arm_counts(df: DataFrame, page: str, outcome: str, old: str, new: str,
               by: str | Sequence[str] | None = None) -> DataFrame:
    """n and conversions of the old and new arm, per group, in one aggregate."""
    is_old, is_new = F.col(page) == old, F.col(page) == new
    aggs = [F.count_if(is_old).alias("n_old"), F.count_if(is_new).alias("n_new"),
            F.coalesce(F.sum(F.when(is_old, F.col(outcome))), F.lit(0)).cast("long").alias("conv_old"),
            F.coalesce(F.sum(F.when(is_new, F.col(outcome))), F.lit(0)).cast("long").alias("conv_new")]
    keys = _cols(by)
    return (df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs))


def _binomial_diffs(batches, n_new: int, n_old: int, p: float, seed: int):
    """Null-model replicates: conversions drawn per arm at the pooled rate.

    Each replicate seeds its own generator from (seed, replicate id), so the
    result does not depend on how replicates are split into tasks.
    """
    for batch in batches:
        ids = batch["id"].to_numpy()
        diffs = np.empty(len(ids))
        for i, rid in enumerate(ids):
            rng = np.random.default_rng([seed, int(rid)])
            diffs[i] = rng.binomial(n_new, p) / n_new - rng.binomial(n_old, p) / n_old
        yield pd.DataFrame({"replicate": ids, "diff": diffs})


def bootstrap_null_diffs(counts: DataFrame, replicates: int = 10000, seed: int = 42) -> DataFrame:
    """Simulated differences new rate - old rate under the pooled null.

    Replicates are spread over tasks with ``mapInPandas``; each task draws two
    binomials per replicate (the exact null model), so the cost grows with the
    number of replicates, not with the rows of the experiment.
    """
    row = counts.first()
    n_new, n_old = int(row["n_new"]), int(row["n_old"])
    p = (row["conv_old"] + row["conv_new"]) / (n_old + n_new) if n_old + n_new else None
    spark = counts.sparkSession
    if not n_new or not n_old or p is None:
        return spark.createDataFrame([], "replicate long, diff double")
    n_tasks = max(1, min(replicates // 500 + 1, 64))
    return (spark.range(0, replicates, numPartitions=n_tasks)
            .mapInPandas(lambda it: _binomial_diffs(it, n_new, n_old, p, seed),
                         "replicate long, diff double"))


def saturated_logit(cells: DataFrame, levels: Sequence[tuple[str, str]],
                    base: str | None = None, intercept_name: str = "intercept") -> DataFrame:
    """Maximum-likelihood logistic regression on one categorical factor.

    ``cells`` holds one row per level: level, n (rows) and successes.  With one
    parameter per level the model is saturated, so the optimum is closed-form:
    each level's fitted rate is its observed rate.  ``levels`` lists
    (term name, level).  With ``base`` set, the intercept is the base level's
    log-odds and every other listed level's term is its log-odds minus the
    base's; without it, each term is its level's log-odds.  Standard errors are
    the square roots of the inverse-information diagonal (sums of
    1/successes + 1/failures); a level with no successes or no failures has an
    infinite optimum and gives NULL.
    """
    ok = (F.col("successes") > 0) & (F.col("successes") < F.col("n"))
    stats = cells.select(
        "level", F.col("n").cast("long").alias("n"), F.col("successes").cast("long").alias("s"),
        F.when(ok, F.log(F.col("successes") / (F.col("n") - F.col("successes")))).alias("lo"),
        F.when(ok, 1.0 / F.col("successes") + 1.0 / (F.col("n") - F.col("successes"))).alias("iv"))
    ll = (F.when(F.col("s") > 0, F.col("s") * F.log(F.col("s") / F.col("n"))).otherwise(0.0)
          + F.when(F.col("n") > F.col("s"),
                   (F.col("n") - F.col("s")) * F.log(1 - F.col("s") / F.col("n"))).otherwise(0.0))
    n_obs = stats.select(F.coalesce(F.sum("n"), F.lit(0)).cast("long")).scalar()
    log_likelihood = stats.select(F.sum(ll)).scalar()
    wanted = [(name, lvl, base is not None) for name, lvl in levels if lvl != base]
    if base is not None:
        wanted = [(intercept_name, base, False)] + wanted
    spark = cells.sparkSession
    terms = spark.createDataFrame(wanted, "term string, level string, relative boolean")
    out = terms.join(stats, "level", "left")
    if base is not None:
        b_lo = stats.filter(F.col("level") == base).select(F.max("lo")).scalar()
        b_iv = stats.filter(F.col("level") == base).select(F.max("iv")).scalar()
        coef = F.when(F.col("relative"), F.col("lo") - b_lo).otherwise(F.col("lo"))
        var = F.when(F.col("relative"), F.col("iv") + b_iv).otherwise(F.col("iv"))
    else:
        coef, var = F.col("lo"), F.col("iv")
    out = out.select("term", coef.alias("coef"), F.sqrt(var).alias("std_err"))
    out = out.withColumn("z", _safe_div(F.col("coef"), F.col("std_err")))
    out = out.withColumn("p_value", 2 * normal_cdf(-F.abs(F.col("z"))))
    return out.withColumns({"n_obs": n_obs, "log_likelihood": log_likelihood})


def logit_glm(df: DataFrame, label: str, features: Sequence[str], intercept: bool = True) -> DataFrame:
    """General unpenalised logistic regression through MLlib's IRLS solver.

    Returns one row per term (features, then 'intercept' when fitted) with
    coefficient, standard error, z and two-sided p-value.  The solver makes a
    few distributed passes; only the coefficient vector reaches the driver.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GeneralizedLinearRegression
    data = VectorAssembler(inputCols=list(features), outputCol="_features").transform(
        df.select(F.col(label).cast("double").alias("_label"), *features))
    model = GeneralizedLinearRegression(family="binomial", link="logit", fitIntercept=intercept,
                                        featuresCol="_features", labelCol="_label", regParam=0.0,
                                        maxIter=50, tol=1e-10).fit(data)
    summary = model.summary
    names = list(features) + (["intercept"] if intercept else [])
    coefs = list(model.coefficients) + ([model.intercept] if intercept else [])
    rows = [(n, float(c), float(se), float(t), float(p)) for n, c, se, t, p in
            zip(names, coefs, summary.coefficientStandardErrors, summary.tValues, summary.pValues)]
    return df.sparkSession.createDataFrame(rows, "term string, coef double, std_err double, z double, p_value double")


def fit_counts_logit(inputs: np.ndarray, n: np.ndarray, successes: np.ndarray, certain: float = 30.0) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood logistic regression on grouped counts: coefficients and standard errors.

    ``inputs`` has a row for each combination of levels, with ``n`` rows of data.  Where a
    coefficient would grow without bound, some combinations tend to a rate of 0 or 1: once
    their log odds pass ``certain`` they say no more about the rest and are left out.
    Coefficients that the remaining ones don't determine are NaN; the others are the limits.
    """
    beta = np.zeros(inputs.shape[1])
    for _ in range(1000):
        odds = inputs @ beta
        pure = np.where(successes == 0, -1, np.where(successes == n, 1, 0))
        open_ = odds * pure < certain
        inputs, n, successes, odds = inputs[open_], n[open_], successes[open_], odds[open_]
        if not len(n):
            break
        rate = 1 / (1 + np.exp(-odds))
        root = np.sqrt(n * rate * (1 - rate))
        step = np.linalg.lstsq(root[:, None] * inputs, (successes - n * rate) / root, rcond=1e-12)[0]
        # Far from the optimum a whole step can overshoot; log odds then move by at most 2.
        move = np.abs(inputs @ step).max()
        beta = beta + step * min(1.0, 2 / max(move, 1e-300))
        if move < 1e-10:
            break
    if not len(n):
        return np.full(len(beta), np.nan), np.full(len(beta), np.nan)
    _, size, axes = np.linalg.svd(inputs, full_matrices=True)
    rank = int((size > 1e-9 * size[0]).sum())
    unique = (axes[rank:] ** 2).sum(0) < 1e-9
    errors = np.sqrt(np.diag(np.linalg.pinv((inputs * (n * rate * (1 - rate))[:, None]).T @ inputs, rcond=1e-14, hermitian=True)))
    return np.where(unique, beta, np.nan), np.where(unique, errors, np.nan)


def ols_by_group(df: DataFrame, by: Sequence[str], y: str, x: str) -> DataFrame:
    """Least squares y = intercept + slope x per group, with standard errors,
    t and two-sided p of the slope, R^2 and F, from one grouped aggregate of
    sufficient statistics.  Statistics that would divide by zero are NULL."""
    by = list(by)
    pairs = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    g = pairs.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col(x).cast("double")).alias("_mx"), F.avg(F.col(y).cast("double")).alias("_my"),
        F.regr_sxx(F.col(y).cast("double"), F.col(x).cast("double")).alias("_sxx"),
        F.regr_syy(F.col(y).cast("double"), F.col(x).cast("double")).alias("_syy"),
        F.regr_sxy(F.col(y).cast("double"), F.col(x).cast("double")).alias("_sxy"))
    n = F.col("n").cast("double")
    slope = F.when((F.col("n") >= 2) & (F.col("_sxx") > 0), F.col("_sxy") / F.col("_sxx"))
    g = g.withColumn("slope", slope).withColumn("intercept", F.col("_my") - F.col("slope") * F.col("_mx"))
    # What a perfect fit leaves is rounding: far below the total in relation.
    left = F.col("_syy") - F.col("slope") * F.col("_sxy")
    ssr = F.when(left > 1e-12 * F.col("_syy"), left).otherwise(0.0)
    s2 = F.when(F.col("n") >= 3, ssr / (n - 2))
    g = g.withColumn("_s2", F.when(F.col("slope").isNotNull(), s2))
    g = g.withColumn("se_slope", F.sqrt(F.col("_s2") / F.col("_sxx")))
    g = g.withColumn("se_intercept", F.sqrt(F.col("_s2") * (1 / n + F.col("_mx") * F.col("_mx") / F.col("_sxx"))))
    g = g.withColumn("t_slope", F.when(F.col("se_slope") > 0, F.col("slope") / F.col("se_slope")))
    g = g.withColumn("p_slope", student_t_two_sided_p(F.col("t_slope"), n - 2))
    g = g.withColumn("r2", F.when(F.col("slope").isNotNull() & (F.col("_syy") > 0),
                                  F.col("_sxy") * F.col("_sxy") / (F.col("_sxx") * F.col("_syy"))))
    g = g.withColumn("f_stat", F.col("t_slope") * F.col("t_slope"))
    return g.select(*by, F.col("n").cast("long").alias("n"), "intercept", "slope", "se_intercept",
                    "se_slope", "t_slope", "p_slope", "r2", "f_stat")


def correlation_by_group(df: DataFrame, by: Sequence[str], y: str, x: str) -> DataFrame:
    """Pearson r over complete pairs per group; NULL for n < 2 or a constant side."""
    by = list(by)
    pairs = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    g = pairs.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxx(F.col(y).cast("double"), F.col(x).cast("double")).alias("_sxx"),
        F.regr_syy(F.col(y).cast("double"), F.col(x).cast("double")).alias("_syy"),
        F.regr_sxy(F.col(y).cast("double"), F.col(x).cast("double")).alias("_sxy"))
    r = F.when((F.col("n") >= 2) & (F.col("_sxx") > 0) & (F.col("_syy") > 0),
               F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy")))
    return g.select(*by, F.col("n").cast("long").alias("n"), r.alias("r"))
