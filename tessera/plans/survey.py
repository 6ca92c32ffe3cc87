"""New-coder survey: interests, countries and learning spend per market.

Respondents are the rows with a stated job-role interest.  Country reports
take a parameter list of candidate markets; the list becomes a small keyed
DataFrame (its size is the parameter's, not the data's) joined to grouped
results, so listed countries without respondents still get their row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalar import option_count, per_period
from tessera.operators.aggregates import box_stats, exact_quantiles, frequencies
from tessera.sources.tables import read_input

# Candidate advertising markets, in the order they are reported.
DEFAULT_COUNTRIES = ["United States of America", "India", "United Kingdom", "Canada"]
# Interests counted as web or mobile development (substring, case-sensitive).
WEB_OR_MOBILE = ["Web Developer", "Mobile Developer"]


def respondents(survey: DataFrame) -> DataFrame:
    return survey.filter(F.col("JobRoleInterest").isNotNull())


def _respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    return respondents(read_input(spark, data_dir, "survey_responses"))


def with_monthly_spend(df: DataFrame) -> DataFrame:
    return df.withColumn("money_per_month", per_period("MoneyForLearning", "MonthsProgramming"))


def _country_list(spark: SparkSession, countries: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(c, i + 1) for i, c in enumerate(countries)],
                                 "country string, position int")


def job_interest_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage of respondents per exact interest answer."""
    r = _respondents(spark, data_dir).select(F.col("JobRoleInterest").alias("job_role_interest"))
    return frequencies(r, "job_role_interest", "respondents", "percentage")


def interest_option_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respondents and percentage per number of comma-separated choices."""
    r = _respondents(spark, data_dir).select(option_count("JobRoleInterest").cast("int").alias("options"))
    return frequencies(r, "options", "respondents", "percentage")


def web_or_mobile_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of respondents whose interests mention web or mobile development."""
    r = _respondents(spark, data_dir)
    hit = None
    for word in WEB_OR_MOBILE:
        c = F.col("JobRoleInterest").contains(word)
        hit = c if hit is None else hit | c
    return r.agg(F.count(F.lit(1)).alias("respondents"), F.count_if(hit).alias("matching")).withColumn(
        "percentage", F.when(F.col("respondents") > 0, 100.0 * F.col("matching") / F.col("respondents")))


def survey_country_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respondents and percentage per country of residence."""
    r = _respondents(spark, data_dir).select(F.col("CountryLive").alias("country"))
    return frequencies(r, "country", "respondents", "percentage")


def _spenders(spark: SparkSession, data_dir: str, countries: Sequence[str]) -> DataFrame:
    r = with_monthly_spend(_respondents(spark, data_dir))
    return (r.filter(F.col("money_per_month").isNotNull() & F.col("CountryLive").isin(list(countries)))
            .select(F.col("CountryLive").alias("country"), "money_per_month"))


def monthly_spend_by_country(spark: SparkSession, data_dir: str,
                             countries: Sequence[str] = DEFAULT_COUNTRIES) -> DataFrame:
    """Mean monthly learning spend of respondents in each listed country."""
    agg = _spenders(spark, data_dir, countries).groupBy("country").agg(
        F.count(F.lit(1)).alias("respondents"), F.avg("money_per_month").alias("mean_monthly_spend"))
    return (_country_list(spark, countries).join(agg, "country", "left")
            .select("country", "position", F.coalesce("respondents", F.lit(0)).cast("long").alias("respondents"),
                    "mean_monthly_spend"))


def spend_box_stats(spark: SparkSession, data_dir: str,
                    countries: Sequence[str] = DEFAULT_COUNTRIES) -> DataFrame:
    """Box-plot statistics of monthly spend per listed country, exact quartiles."""
    return box_stats(_spenders(spark, data_dir, countries), ["country"], "money_per_month", exact=True)


def spend_box_stats_approx(spark: SparkSession, data_dir: str,
                           countries: Sequence[str] = DEFAULT_COUNTRIES) -> DataFrame:
    """Box-plot statistics of monthly spend per listed country from quartile
    sketches (bounded memory per country)."""
    return box_stats(_spenders(spark, data_dir, countries), ["country"], "money_per_month", exact=False)


def market_report(spark: SparkSession, data_dir: str,
                  countries: Sequence[str] = DEFAULT_COUNTRIES) -> DataFrame:
    """Per candidate market: respondents, their share of respondents with a
    country, and the mean and median monthly learning spend."""
    r = with_monthly_spend(_respondents(spark, data_dir))
    with_country = r.filter(F.col("CountryLive").isNotNull())
    total = with_country.select(F.count(F.lit(1))).scalar()
    listed = with_country.filter(F.col("CountryLive").isin(list(countries))).withColumnRenamed("CountryLive", "country")
    counts = listed.groupBy("country").agg(
        F.count(F.lit(1)).alias("respondents"),
        F.count("money_per_month").alias("spend_respondents"),
        F.avg("money_per_month").alias("mean_monthly_spend"))
    medians = exact_quantiles(listed, ["country"], "money_per_month", [0.5], ["median_monthly_spend"]).drop("n")
    return (_country_list(spark, countries).join(counts, "country", "left").join(medians, "country", "left")
            .select("country", "position",
                    F.coalesce("respondents", F.lit(0)).cast("long").alias("respondents"),
                    (100.0 * F.coalesce("respondents", F.lit(0)) / total).alias("share_pct"),
                    F.coalesce("spend_respondents", F.lit(0)).cast("long").alias("spend_respondents"),
                    "mean_monthly_spend", "median_monthly_spend"))


_RESP = "SELECT * FROM survey_responses WHERE JobRoleInterest IS NOT NULL"
_SPEND = ("CASE WHEN MonthsProgramming = 0 THEN MoneyForLearning ELSE MoneyForLearning / MonthsProgramming END")
_LIST = ("(VALUES ('United States of America', 1), ('India', 2), ('United Kingdom', 3), ('Canada', 4)) "
         "AS l(country, position)")

# Reference SQL (DuckDB) for interest answer frequencies.
JOB_INTEREST_FREQUENCIES_SQL = f"""
SELECT JobRoleInterest AS job_role_interest, count(*) AS respondents,
       100.0 * count(*) / (SELECT count(*) FROM ({_RESP})) AS percentage
FROM ({_RESP}) GROUP BY JobRoleInterest
"""

# Reference SQL (DuckDB) for the number of choices per respondent.
INTEREST_OPTION_COUNTS_SQL = f"""
SELECT CAST(len(string_split(JobRoleInterest, ',')) AS INTEGER) AS options, count(*) AS respondents,
       100.0 * count(*) / (SELECT count(*) FROM ({_RESP})) AS percentage
FROM ({_RESP}) GROUP BY 1
"""

# Reference SQL (DuckDB) for the web-or-mobile share.
WEB_OR_MOBILE_SHARE_SQL = f"""
SELECT count(*) AS respondents,
       count(*) FILTER (WHERE contains(JobRoleInterest, 'Web Developer') OR contains(JobRoleInterest, 'Mobile Developer')) AS matching,
       CASE WHEN count(*) > 0 THEN 100.0 * (count(*) FILTER (WHERE contains(JobRoleInterest, 'Web Developer')
            OR contains(JobRoleInterest, 'Mobile Developer'))) / count(*) END AS percentage
FROM ({_RESP})
"""

# Reference SQL (DuckDB) for country shares.
SURVEY_COUNTRY_SHARES_SQL = f"""
SELECT CountryLive AS country, count(*) AS respondents,
       100.0 * count(*) / (SELECT count(*) FROM ({_RESP}) WHERE CountryLive IS NOT NULL) AS percentage
FROM ({_RESP}) WHERE CountryLive IS NOT NULL GROUP BY CountryLive
"""

_SPENDERS = f"""
SELECT CountryLive AS country, {_SPEND} AS money_per_month FROM ({_RESP})
WHERE CountryLive IN ('United States of America', 'India', 'United Kingdom', 'Canada')
  AND {_SPEND} IS NOT NULL
"""

# Reference SQL (DuckDB) for mean monthly spend per listed country.
MONTHLY_SPEND_BY_COUNTRY_SQL = f"""
WITH s AS ({_SPENDERS})
SELECT l.country, CAST(l.position AS INTEGER) AS position, count(s.money_per_month) AS respondents,
       avg(s.money_per_month) AS mean_monthly_spend
FROM {_LIST} LEFT JOIN s ON s.country = l.country GROUP BY l.country, l.position
"""

# Reference SQL (DuckDB) for box-plot statistics per listed country.
SPEND_BOX_STATS_SQL = f"""
WITH s AS ({_SPENDERS}),
q AS (
  SELECT country, count(*) AS n, quantile_cont(money_per_month, 0.25) AS q1,
         quantile_cont(money_per_month, 0.5) AS median, quantile_cont(money_per_month, 0.75) AS q3
  FROM s GROUP BY country
), f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.country, f.n, f.q1, f.median, f.q3, f.iqr,
       min(s.money_per_month) FILTER (WHERE s.money_per_month >= f.lo) AS lower_whisker,
       max(s.money_per_month) FILTER (WHERE s.money_per_month <= f.hi) AS upper_whisker,
       count(*) FILTER (WHERE s.money_per_month < f.lo OR s.money_per_month > f.hi) AS outliers
FROM f JOIN s ON s.country = f.country
GROUP BY f.country, f.n, f.q1, f.median, f.q3, f.iqr
"""

# Reference SQL (DuckDB) for the market report.
MARKET_REPORT_SQL = f"""
WITH r AS (SELECT CountryLive AS country, {_SPEND} AS money_per_month FROM ({_RESP}) WHERE CountryLive IS NOT NULL)
SELECT l.country, CAST(l.position AS INTEGER) AS position, count(r.country) AS respondents,
       100.0 * count(r.country) / (SELECT count(*) FROM r) AS share_pct,
       count(r.money_per_month) AS spend_respondents, avg(r.money_per_month) AS mean_monthly_spend,
       quantile_cont(r.money_per_month, 0.5) AS median_monthly_spend
FROM {_LIST} LEFT JOIN r ON r.country = l.country GROUP BY l.country, l.position
"""
