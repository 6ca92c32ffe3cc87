"""A/B experiment: cleaning, conversion summaries, tests and models.

Cleaning keeps rows whose arm and page agree and then each user's first
exposure (a ``min_by`` aggregate, so a heavy user never fills one task).
Every test works from per-arm counts produced by one grouped aggregate; the
logistic models on a categorical factor are saturated, so their maximum
likelihood optimum is read off cell counts exactly instead of iterating.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.distributions import normal_cdf, normal_quantile
from tessera.operators.relational import duplicates, keep_first
from tessera.operators.stats import (Z_975, arm_counts, bootstrap_null_diffs,
                                     proportion_ztest, saturated_logit)
from tessera.plans.sqlmath import normal_cdf_sql
from tessera.sources.tables import read_input

# Arms and the page each arm should see.
ALIGNED_PAIRS = [("control", "old_page"), ("treatment", "new_page")]
OLD_PAGE, NEW_PAGE = "old_page", "new_page"
# Countries modelled, and the base level of the model with an intercept.
MODEL_COUNTRIES = ["CA", "UK", "US"]
BASE_COUNTRY = "US"

ZTEST_COLUMNS = ["n_old", "n_new", "conv_old", "conv_new", "p_old", "p_new", "p_pooled",
                 "z", "p_value", "alpha", "critical_value", "reject"]


def _aligned_condition(group: str, page: str) -> Column:
    cond = None
    for g, p in ALIGNED_PAIRS:
        c = (F.col(group) == g) & (F.col(page) == p)
        cond = c if cond is None else cond | c
    return cond


def is_aligned(group: str = "group", page: str = "landing_page") -> Column:
    """True when arm and page agree; NULL in either gives false."""
    return F.coalesce(_aligned_condition(group, page), F.lit(False))


def aligned_exposures(exposures: DataFrame) -> DataFrame:
    # The bare OR of equalities (NULL counts as false in a filter) reaches the
    # Parquet scan as a pushed filter.
    return exposures.filter(_aligned_condition("group", "landing_page"))


def clean(exposures: DataFrame) -> DataFrame:
    """Aligned exposures, each user's first by seq."""
    return keep_first(aligned_exposures(exposures), "user_id", ["seq"])


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(read_input(spark, data_dir, "ab_exposures"))


def experiment_clean_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposures whose arm and page agree, one per user (smallest seq)."""
    return _clean(spark, data_dir)


def experiment_misaligned_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of exposures per (group, landing_page) whose arm and page disagree."""
    ex = read_input(spark, data_dir, "ab_exposures")
    return (ex.filter(~is_aligned()).groupBy("group", "landing_page")
            .agg(F.count(F.lit(1)).alias("rows")))


def experiment_repeated_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second and later aligned exposures of users exposed more than once."""
    return duplicates(aligned_exposures(read_input(spark, data_dir, "ab_exposures")), "user_id", "seq")


def summary(cleaned: DataFrame) -> DataFrame:
    """Per arm: users, conversions, rate and share, plus the pooled rate and
    the treatment-minus-control difference.  Totals come from the per-arm
    rows (one per arm), so the cleaned exposures are aggregated once."""
    arms = cleaned.groupBy("group").agg(
        F.count(F.lit(1)).alias("users"),
        F.coalesce(F.sum("converted"), F.lit(0)).cast("long").alias("conversions"))
    all_arms = Window.partitionBy()
    rate = F.col("conversions") / F.col("users")

    def arm_rate(name: str) -> Column:
        return F.max(F.when(F.col("group") == name, rate)).over(all_arms)

    return arms.select("group", "users", "conversions", rate.alias("conversion_rate"),
                       (F.col("users") / F.sum("users").over(all_arms)).alias("traffic_share"),
                       (F.sum("conversions").over(all_arms) / F.sum("users").over(all_arms)).alias("pooled_rate"),
                       (arm_rate("treatment") - arm_rate("control")).alias("observed_diff"))


def conversion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arm: users, conversions, rate and traffic share, with the pooled
    rate and the treatment-minus-control difference."""
    return summary(_clean(spark, data_dir))


def ztest(cleaned: DataFrame, alpha: float = 0.05, by: str | None = None) -> DataFrame:
    counts = arm_counts(cleaned, "landing_page", "converted", OLD_PAGE, NEW_PAGE, by)
    keys = [by] if by else []
    return proportion_ztest(counts, alpha).select(*keys, *ZTEST_COLUMNS)


def conversion_ztest(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Pooled two-proportion z-test that the new page converts better."""
    return ztest(_clean(spark, data_dir), alpha)


def daily_test(cleaned: DataFrame, alpha: float = 0.05) -> DataFrame:
    """The z-test on all exposures up to each day, with the number of days in a
    row, ending with this one, on which the new page wins.

    Exposures are first counted per day, so the running totals are over one row a day.
    """
    days = arm_counts(cleaned.select(F.to_date("timestamp").alias("date"), "landing_page", "converted")
                      .filter(F.col("date").isNotNull()), "landing_page", "converted", OLD_PAGE, NEW_PAGE, "date")
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = days.select("date", *[F.sum(c).over(so_far).alias(c) for c in ["n_old", "n_new", "conv_old", "conv_new"]])
    tested = proportion_ztest(totals, alpha).select("date", "n_old", "n_new", "conv_old", "conv_new", "z", "p_value", "reject")
    rejected = F.coalesce("reject", F.lit(False))
    runs = tested.withColumn("_run", F.count_if(~rejected).over(so_far))
    in_run = Window.partitionBy("_run").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return runs.withColumn("days_rejecting", F.count_if(rejected).over(in_run)).drop("_run")


def experiment_daily_test(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """The experiment followed day by day: the test so far and how long the new page has been winning."""
    return daily_test(_clean(spark, data_dir), alpha)


def with_countries(cleaned: DataFrame, countries: DataFrame) -> DataFrame:
    """Each cleaned exposure once per matching country row; users without a
    country drop out."""
    return cleaned.join(countries.select("user_id", "country"), "user_id", "inner")


def conversion_ztest_by_country(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """The pooled z-test within each user country."""
    joined = with_countries(_clean(spark, data_dir), read_input(spark, data_dir, "ab_countries"))
    return ztest(joined, alpha, by="country")


def bootstrap(cleaned: DataFrame, replicates: int = 10000, seed: int = 42) -> DataFrame:
    counts = arm_counts(cleaned, "landing_page", "converted", OLD_PAGE, NEW_PAGE).cache()
    observed = counts.select(
        (F.try_divide("conv_new", "n_new") - F.try_divide("conv_old", "n_old")).alias("d"))
    observed_diff = observed.first()["d"]
    diffs = bootstrap_null_diffs(counts, replicates, seed)
    counts.unpersist()
    return diffs.agg(
        F.lit(replicates).cast("int").alias("replicates"),
        F.lit(observed_diff).cast("double").alias("observed_diff"),
        F.stddev_samp("diff").alias("null_sd"),
        (F.count_if(F.col("diff") > F.lit(observed_diff)) / F.lit(replicates)).alias("p_value"))


def conversion_bootstrap(spark: SparkSession, data_dir: str, replicates: int = 10000,
                         seed: int = 42) -> DataFrame:
    """Share of null-model replicates (both pages converting at the pooled
    rate) whose new-minus-old difference exceeds the observed one."""
    return bootstrap(_clean(spark, data_dir), replicates, seed)


def _cells(df: DataFrame, level: Column) -> DataFrame:
    return df.groupBy(level.alias("level")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("converted"), F.lit(0)).alias("successes"))


def page_logit(cleaned: DataFrame) -> DataFrame:
    level = F.when(F.col("landing_page") == NEW_PAGE, "1").otherwise("0")
    fit = saturated_logit(_cells(cleaned, level), [("ab_page", "1")], base="0")
    return fit.select("term", "coef", "std_err", "z", "p_value",
                      (F.col("coef") - Z_975 * F.col("std_err")).alias("ci_low"),
                      (F.col("coef") + Z_975 * F.col("std_err")).alias("ci_high"),
                      "n_obs", "log_likelihood")


def conversion_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression of conversion on an intercept and the new-page
    indicator: coefficients, standard errors, z, p, 95% intervals and fit."""
    return page_logit(_clean(spark, data_dir))


def country_logit(joined: DataFrame, intercept: bool = True) -> DataFrame:
    rows = joined.filter(F.col("country").isin(MODEL_COUNTRIES))
    levels = [(c, c) for c in MODEL_COUNTRIES]
    fit = saturated_logit(_cells(rows, F.col("country")), levels,
                          base=BASE_COUNTRY if intercept else None)
    return fit.select("term", "coef", "std_err", "z", "p_value",
                      F.exp("coef").alias("odds_ratio"), "n_obs")


def country_conversion_logit(spark: SparkSession, data_dir: str, intercept: bool = True) -> DataFrame:
    """Logistic regression of conversion on user country (US as base when
    an intercept is fitted), with exponentiated coefficients."""
    joined = with_countries(_clean(spark, data_dir), read_input(spark, data_dir, "ab_countries"))
    return country_logit(joined, intercept)


def interaction_logit(joined: DataFrame, base: str = "UK") -> DataFrame:
    """Logistic regression of conversion on page, country and their interaction.

    The model has one parameter for each of the six country-page cells, so its terms
    are sums and differences of the cells' log odds.  A likelihood-ratio test compares
    it with the model without interaction, which is fitted to the same six counts.
    """
    counts = joined.filter(F.col("country").isin(MODEL_COUNTRIES)).groupBy("country", F.col("landing_page").alias("page")).agg(
        F.count("*").alias("n"), F.sum("converted").alias("converted"))
    cells = np.zeros((len(MODEL_COUNTRIES), 2, 2))
    for row in counts.collect():
        cells[MODEL_COUNTRIES.index(row["country"]), int(row["page"] == "new_page")] = row["n"] - row["converted"], row["converted"]
    home, others = MODEL_COUNTRIES.index(base), [c for c in MODEL_COUNTRIES if c != base]
    terms = {"intercept": [(home, 0, 1)], "ab_page": [(home, 1, 1), (home, 0, -1)]}
    for name in others:
        at = MODEL_COUNTRIES.index(name)
        terms[name] = [(at, 0, 1), (home, 0, -1)]
        terms[f"ab_page:{name}"] = [(at, 1, 1), (at, 0, -1), (home, 1, -1), (home, 0, 1)]
    statistic = interaction_statistic(cells)
    tail = None if statistic is None else math.exp(-statistic / 2)  # chi-squared with 2 degrees of freedom
    rows = []
    for term, parts in terms.items():
        used = [cells[c, page] for c, page, _ in parts]
        figures = (None,) * 5
        if all(cell.min() > 0 for cell in used):
            coef = float(sum(sign * math.log(cell[1] / cell[0]) for (_, _, sign), cell in zip(parts, used)))
            error = math.sqrt(sum((1 / cell).sum() for cell in used))
            figures = coef, error, coef / error, math.erfc(abs(coef / error) / math.sqrt(2)), math.exp(coef)
        rows.append((term, *figures, int(cells.sum()), statistic, tail))
    return joined.sparkSession.createDataFrame(
        rows, "term string, coef double, std_err double, z double, p_value double, odds_ratio double, n_obs long, lr_statistic double, lr_p_value double")


def interaction_statistic(cells: np.ndarray, tolerance: float = 1e-12) -> float | None:
    """Twice the log likelihood that country-page interaction adds; None if a cell of ``cells[country, page, outcome]`` is empty.

    The additive model is fitted by scaling to the observed margins in turn, which
    also reaches the limit where a coefficient grows without bound.
    """
    sizes = cells.sum(2)
    if (sizes == 0).any():
        return None

    def log_likelihood(expected: np.ndarray) -> float:
        seen = cells > 0
        return float((cells[seen] * np.log((expected / expected.sum(2, keepdims=True))[seen])).sum())

    expected, before = np.ones_like(cells), -math.inf
    for _ in range(100_000):
        for axis in range(3):
            margin = expected.sum(axis, keepdims=True)
            expected = expected * np.divide(cells.sum(axis, keepdims=True), margin, out=np.zeros_like(margin), where=margin > 0)
        now = log_likelihood(expected)
        if now - before <= tolerance * abs(now):
            break
        before = now
    return max(0.0, 2 * (log_likelihood(cells) - now))


def experiment_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the new page works differently from country to country."""
    return interaction_logit(with_countries(_clean(spark, data_dir), read_input(spark, data_dir, "ab_countries")))


def country_rates(joined: DataFrame) -> DataFrame:
    return (joined.groupBy("country", "landing_page")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.sum("converted"), F.lit(0)).cast("long").alias("conversions"))
            .withColumn("conversion_rate", F.col("conversions") / F.col("rows")))


def country_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion rate of cleaned exposures per user country and page."""
    joined = with_countries(_clean(spark, data_dir), read_input(spark, data_dir, "ab_countries"))
    return country_rates(joined)


def experiment_report(spark: SparkSession, data_dir: str, alpha: float = 0.05,
                      replicates: int = 10000, seed: int = 42) -> DataFrame:
    """The whole experiment readout, one row per segment ('all' and each
    country): arm sizes and rates, the z-test, the page effect as an odds
    ratio with its logit p-value, and, for 'all', the simulation p-value."""
    cleaned = _clean(spark, data_dir)
    joined = with_countries(cleaned, read_input(spark, data_dir, "ab_countries"))
    segments = (cleaned.withColumn("segment", F.lit("all"))
                .unionByName(joined.withColumnRenamed("country", "segment")))
    tests = ztest(segments, alpha, by="segment")
    def odds(s, n):
        return F.col(s) / (F.col(n) - F.col(s))

    estimable = ((F.col("conv_old") > 0) & (F.col("conv_new") > 0)
                 & (F.col("conv_old") < F.col("n_old")) & (F.col("conv_new") < F.col("n_new")))
    effect = F.when(estimable, F.log(odds("conv_new", "n_new") / odds("conv_old", "n_old")))
    se = F.when(estimable, F.sqrt(1.0 / F.col("conv_new") + 1.0 / (F.col("n_new") - F.col("conv_new"))
                                  + 1.0 / F.col("conv_old") + 1.0 / (F.col("n_old") - F.col("conv_old"))))
    boot = bootstrap(cleaned, replicates, seed).select("p_value").first()["p_value"]
    report = tests.select(
        "segment", "n_old", "n_new", "conv_old", "conv_new", "p_old", "p_new",
        (F.col("p_new") - F.col("p_old")).alias("observed_diff"), "z", "p_value", "reject",
        F.exp(effect).alias("odds_ratio"),
        (2 * normal_cdf(-F.abs(effect / se))).alias("logit_p_value"),
        F.when(F.col("segment") == "all", F.lit(boot)).alias("bootstrap_p_value"))
    return report


_CLEAN_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS rn
  FROM ab_exposures
  WHERE ("group" = 'control' AND landing_page = 'old_page')
     OR ("group" = 'treatment' AND landing_page = 'new_page')
) WHERE rn = 1
"""

# Reference SQL (DuckDB) for the cleaned exposures.
EXPERIMENT_CLEAN_EXPOSURES_SQL = f"""
SELECT seq, user_id, "timestamp", "group", landing_page, converted FROM ({_CLEAN_SQL})
"""

# Reference SQL (DuckDB) for the misaligned exposure counts.
EXPERIMENT_MISALIGNED_COUNTS_SQL = """
SELECT "group", landing_page, count(*) AS rows FROM ab_exposures
WHERE NOT coalesce(("group" = 'control' AND landing_page = 'old_page')
               OR ("group" = 'treatment' AND landing_page = 'new_page'), false)
GROUP BY "group", landing_page
"""

# Reference SQL (DuckDB) for the repeated aligned exposures.
EXPERIMENT_REPEATED_USERS_SQL = """
SELECT seq, user_id, "timestamp", "group", landing_page, converted FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS rn
  FROM ab_exposures
  WHERE ("group" = 'control' AND landing_page = 'old_page')
     OR ("group" = 'treatment' AND landing_page = 'new_page')
) WHERE rn > 1
"""

# Reference SQL (DuckDB) for the per-arm summary.
CONVERSION_SUMMARY_SQL = f"""
WITH c AS ({EXPERIMENT_CLEAN_EXPOSURES_SQL}),
arms AS (SELECT "group", count(*) AS users, CAST(sum(converted) AS BIGINT) AS conversions FROM c GROUP BY "group"),
tot AS (SELECT count(*) AS n, sum(converted) / count(*) AS pooled,
               avg(converted) FILTER (WHERE "group" = 'treatment') - avg(converted) FILTER (WHERE "group" = 'control') AS diff
        FROM c)
SELECT "group", users, conversions, conversions / users AS conversion_rate, users / tot.n AS traffic_share,
       tot.pooled AS pooled_rate, tot.diff AS observed_diff
FROM arms, tot
"""


def _ztest_sql(source: str, key: str | None, alpha: float = 0.05) -> str:
    keys = f"{key}, " if key else ""
    group = f"GROUP BY {key}" if key else ""
    z = ("CASE WHEN p_pooled * (1 - p_pooled) * (1.0 / n_old + 1.0 / n_new) > 0 THEN "
         "(p_old - p_new) / sqrt(p_pooled * (1 - p_pooled) * (1.0 / n_old + 1.0 / n_new)) END")
    return f"""
WITH c AS ({source}),
k AS (
  SELECT {keys}count(*) FILTER (WHERE landing_page = 'old_page') AS n_old,
         count(*) FILTER (WHERE landing_page = 'new_page') AS n_new,
         CAST(coalesce(sum(converted) FILTER (WHERE landing_page = 'old_page'), 0) AS BIGINT) AS conv_old,
         CAST(coalesce(sum(converted) FILTER (WHERE landing_page = 'new_page'), 0) AS BIGINT) AS conv_new
  FROM c {group}
), p AS (
  SELECT *, CASE WHEN n_old > 0 THEN conv_old / n_old END AS p_old,
         CASE WHEN n_new > 0 THEN conv_new / n_new END AS p_new,
         CASE WHEN n_old + n_new > 0 THEN (conv_old + conv_new) / (n_old + n_new) END AS p_pooled
  FROM k
), zz AS (SELECT *, {z} AS z FROM p)
SELECT {keys}n_old, n_new, conv_old, conv_new, p_old, p_new, p_pooled, z,
       {normal_cdf_sql('z')} AS p_value, CAST({float(alpha)!r} AS DOUBLE) AS alpha,
       CAST({normal_quantile(1 - alpha)!r} AS DOUBLE) AS critical_value, {normal_cdf_sql('z')} < {float(alpha)!r} AS reject
FROM zz
"""


# Reference SQL (DuckDB) for the overall z-test.
CONVERSION_ZTEST_SQL = _ztest_sql(EXPERIMENT_CLEAN_EXPOSURES_SQL, None)

# Reference SQL (DuckDB) for the z-test per country.
CONVERSION_ZTEST_BY_COUNTRY_SQL = _ztest_sql(
    f"SELECT e.*, a.country FROM ({EXPERIMENT_CLEAN_EXPOSURES_SQL}) e JOIN ab_countries a USING (user_id)",
    "country")

# Reference SQL (DuckDB) for the page logit (closed form of the saturated model).
CONVERSION_LOGIT_SQL = f"""
WITH c AS ({EXPERIMENT_CLEAN_EXPOSURES_SQL}),
cells AS (
  SELECT CASE WHEN landing_page = 'new_page' THEN 1 ELSE 0 END AS lvl, count(*) AS n,
         sum(converted) AS s FROM c GROUP BY 1
), st AS (
  SELECT lvl, n, s,
         CASE WHEN s > 0 AND s < n THEN ln(s / (n - s)) END AS lo,
         CASE WHEN s > 0 AND s < n THEN 1.0 / s + 1.0 / (n - s) END AS iv,
         (CASE WHEN s > 0 THEN s * ln(s / n) ELSE 0 END) + (CASE WHEN n > s THEN (n - s) * ln(1 - s / n) ELSE 0 END) AS ll
  FROM cells
), tot AS (SELECT CAST(sum(n) AS BIGINT) AS n_obs, sum(ll) AS log_likelihood FROM st),
b AS (SELECT max(lo) AS b_lo, max(iv) AS b_iv FROM st WHERE lvl = 0),
t AS (SELECT max(lo) AS t_lo, max(iv) AS t_iv FROM st WHERE lvl = 1),
terms AS (
  SELECT 'intercept' AS term, b_lo AS coef, sqrt(b_iv) AS std_err FROM b
  UNION ALL SELECT 'ab_page', t_lo - b_lo, sqrt(t_iv + b_iv) FROM b, t
), z AS (SELECT *, CASE WHEN std_err <> 0 THEN coef / std_err END AS z FROM terms)
SELECT term, coef, std_err, z, 2 * {normal_cdf_sql('-abs(z)')} AS p_value,
       coef - {Z_975!r} * std_err AS ci_low, coef + {Z_975!r} * std_err AS ci_high,
       n_obs, log_likelihood
FROM z, tot
"""

# Reference SQL (DuckDB) for the country logit with an intercept (US base).
COUNTRY_CONVERSION_LOGIT_SQL = f"""
WITH c AS (
  SELECT e.*, a.country FROM ({EXPERIMENT_CLEAN_EXPOSURES_SQL}) e JOIN ab_countries a USING (user_id)
  WHERE a.country IN ('CA', 'UK', 'US')
), st AS (
  SELECT country, count(*) AS n, sum(converted) AS s,
         CASE WHEN sum(converted) > 0 AND sum(converted) < count(*) THEN ln(sum(converted) / (count(*) - sum(converted))) END AS lo,
         CASE WHEN sum(converted) > 0 AND sum(converted) < count(*) THEN 1.0 / sum(converted) + 1.0 / (count(*) - sum(converted)) END AS iv
  FROM c GROUP BY country
), lv AS (SELECT * FROM (VALUES ('intercept', 'US', false), ('CA', 'CA', true), ('UK', 'UK', true)) v(term, level, rel)),
b AS (SELECT max(lo) AS b_lo, max(iv) AS b_iv FROM st WHERE country = 'US'),
terms AS (
  SELECT term, CASE WHEN rel THEN lo - b_lo ELSE lo END AS coef,
         sqrt(CASE WHEN rel THEN iv + b_iv ELSE iv END) AS std_err
  FROM lv LEFT JOIN st ON st.country = lv.level, b
), z AS (SELECT *, CASE WHEN std_err <> 0 THEN coef / std_err END AS z FROM terms)
SELECT term, coef, std_err, z, 2 * {normal_cdf_sql('-abs(z)')} AS p_value, exp(coef) AS odds_ratio,
       (SELECT CAST(sum(n) AS BIGINT) FROM st) AS n_obs
FROM z
"""

# Reference SQL (DuckDB) for conversion rates per country and page.
COUNTRY_CONVERSION_RATES_SQL = f"""
SELECT a.country, e.landing_page, count(*) AS rows, CAST(sum(e.converted) AS BIGINT) AS conversions,
       sum(e.converted) / count(*) AS conversion_rate
FROM ({EXPERIMENT_CLEAN_EXPOSURES_SQL}) e JOIN ab_countries a USING (user_id)
GROUP BY a.country, e.landing_page
"""


# Reference SQL (DuckDB) for the daily test.
EXPERIMENT_DAILY_TEST_SQL = f"""
WITH e AS ({EXPERIMENT_CLEAN_EXPOSURES_SQL}),
d AS (SELECT DISTINCT CAST("timestamp" AS DATE) AS date FROM e WHERE "timestamp" IS NOT NULL),
t AS ({_ztest_sql("SELECT d.date, e.landing_page, e.converted FROM d JOIN e ON CAST(e.timestamp AS DATE) <= d.date", "date")}),
r AS (SELECT *, count(*) FILTER (WHERE reject IS NOT TRUE) OVER (ORDER BY date) AS run FROM t)
SELECT date, n_old, n_new, conv_old, conv_new, z, p_value, reject,
       count(*) FILTER (WHERE reject) OVER (PARTITION BY run ORDER BY date) AS days_rejecting
FROM r
"""
