"""Medical appointment features and no-show rates.

Raw appointment rows are renamed, parsed and enriched with derived features
in one projection; every report is a single grouped aggregate over those
features.  The eight factor reports share one scan: factors are unpivoted to
(factor, level) pairs and grouped once.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalar import (above, capped_bucket, cut, days_between,
                                      hour_of, parse_iso, recode)
from tessera.operators.aggregates import describe, histogram
from tessera.operators.relational import one_hot
from tessera.operators.stats import Z_975, fit_counts_logit
from tessera.sources.tables import read_input

# Snake-case names of the raw columns, in file order.
RAW_NAMES = ["patient_id", "appointment_id", "gender", "scheduled_day", "appointment_day",
             "age", "neighborhood", "scholarship", "hypertension", "diabetes",
             "alcoholism", "handicap", "sms_received", "no_show"]

# Lead-time groups: right-closed intervals on these edges, in days.
LEAD_TIME_EDGES = [-1, 0, 3, 7, 14, 30, 200]
LEAD_TIME_LABELS = ["A: Same Day", "B: 1-3 Days", "C: 4-7 Days", "D: 8-14 Days",
                    "E: 14-30 Days", "F: 31+ Days"]

# Factors of the no-show report, in report order.
REPORT_FACTORS = ["gender", "generation", "scholarship", "hypertension", "diabetes",
                  "alcoholism", "is_handicapped", "sms_received"]

# Factors whose effects on the odds are estimated together.
ODDS_FACTORS = ["gender", "generation", "days_between_group", "sms_received", "scholarship", "hypertension",
                "diabetes", "alcoholism", "is_handicapped"]

# Numeric raw columns that are described.
NUMERIC_COLUMNS = ["AppointmentID", "Age", "Scholarship", "Hipertension", "Diabetes",
                   "Alcoholism", "Handcap", "SMS_received"]

FEATURE_COLUMNS = ["appointment_id", "patient_id", "gender", "scheduled_at", "appointment_at",
                   "scheduled_hour", "days_between", "days_between_group", "age", "generation",
                   "neighborhood", "scholarship", "hypertension", "diabetes", "alcoholism",
                   "handicap", "is_handicapped", "sms_received", "no_show"]


def features(raw: DataFrame) -> DataFrame:
    """Rename the raw columns by position and derive the analysis features."""
    df = raw.toDF(*RAW_NAMES)
    df = df.withColumns({
        "scheduled_at": parse_iso("scheduled_day"),
        "appointment_at": parse_iso("appointment_day"),
    })
    df = df.withColumns({
        "scheduled_hour": hour_of("scheduled_at"),
        "days_between": days_between("scheduled_at", "appointment_at"),
        "generation": capped_bucket("age", 10, 9),
        "is_handicapped": above("handicap", 0),
        "no_show": recode("no_show", {"Yes": 1, "No": 0}).cast("int"),
    })
    df = df.withColumn("days_between_group", cut("days_between", LEAD_TIME_EDGES, LEAD_TIME_LABELS))
    return df.select(*FEATURE_COLUMNS)


def appointment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per appointment with booking hour, lead days and group, age
    group, handicap flag and a 0/1 no-show outcome."""
    return features(read_input(spark, data_dir, "appointments"))


def forecast_inputs(feats: DataFrame) -> tuple[DataFrame, list[str]]:
    """Numeric inputs, never NULL, known when an appointment is booked; and their names."""
    known = feats.columns
    df = one_hot(feats, "days_between_group", LEAD_TIME_LABELS, "lead_")
    df = one_hot(df, "generation", range(1, 10), "generation_")
    df = one_hot(df, "gender", ["F", "M"], "gender_")
    df = one_hot(df.withColumn("weekday", F.dayofweek("appointment_at")), "weekday", range(1, 8), "weekday_").drop("weekday")
    flags = ["scholarship", "hypertension", "diabetes", "alcoholism", "is_handicapped", "sms_received"]
    df = df.withColumns({f"has_{f}": F.coalesce((F.col(f).cast("int") > 0).cast("int"), F.lit(0)) for f in flags})
    df = df.withColumn("lead_log", F.log1p(F.greatest(F.coalesce("days_between", F.lit(0)), F.lit(0))))
    return df, [c for c in df.columns if c not in known]


def forecast(feats: DataFrame, split_date: str | None = None, penalty: float = 0.02) -> DataFrame:
    """Chance of a no-show for appointments on or after ``split_date`` (by default the
    latest month), from a logistic regression on earlier ones.

    Without both outcomes among the earlier appointments there is nothing to learn;
    every appointment then gets their no-show rate with one of each outcome added.
    """
    start = F.lit(split_date).cast("date") if split_date else feats.select(F.trunc(F.max("appointment_at"), "month")).scalar()
    inputs, names = forecast_inputs(feats)
    past = inputs.filter((F.col("appointment_at") < start) & F.col("no_show").isNotNull())
    future = inputs.filter(F.col("appointment_at") >= start)
    total, missed = past.select(F.count("*"), F.coalesce(F.sum("no_show"), F.lit(0))).first()
    if 0 < missed < total:
        model = Pipeline(stages=[
            VectorAssembler(inputCols=names, outputCol="inputs"),
            LogisticRegression(featuresCol="inputs", labelCol="no_show", probabilityCol="chances", regParam=penalty, maxIter=100),
        ]).fit(past)
        chance = vector_to_array("chances")[1]
        future = model.transform(future)
    else:
        chance = F.lit((missed + 1) / (total + 2))
    return future.select("appointment_id", F.to_date("appointment_at").alias("appointment_date"), "no_show",
                         F.least(F.greatest(chance, F.lit(1e-6)), F.lit(1 - 1e-6)).alias("no_show_probability"))


def no_show_forecast(spark: SparkSession, data_dir: str, split_date: str | None = None) -> DataFrame:
    """Chance that a patient misses each appointment of the latest month."""
    return forecast(appointment_features(spark, data_dir), split_date)


def rates_by_factors(feats: DataFrame, factors=REPORT_FACTORS) -> DataFrame:
    levels = feats.select("no_show", F.inline(F.array(*[
        F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("level")) for f in factors])))
    return (levels.filter(F.col("level").isNotNull())
            .groupBy("factor", "level")
            .agg(F.count(F.lit(1)).alias("appointments"),
                 F.coalesce(F.sum("no_show"), F.lit(0)).cast("long").alias("no_shows"),
                 F.avg("no_show").alias("no_show_rate")))


def no_show_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """No-show counts and rates for each level of eight patient and booking
    factors, one factor at a time."""
    return rates_by_factors(appointment_features(spark, data_dir))


def odds_by_factors(feats: DataFrame, factors=ODDS_FACTORS) -> DataFrame:
    """Odds ratio of a no-show for each level of each factor against the factor's smallest
    level, all other factors held equal.

    The model needs only counts for each combination of levels, of which there are a few
    thousand however many appointments there are.
    """
    cells = feats.dropna(subset=["no_show", *factors]).groupBy(*factors).agg(F.count("*").alias("n"), F.sum("no_show").alias("missed")).collect()
    n, missed = (np.array([c[name] for c in cells], float) for name in ("n", "missed"))
    terms = [(f, level, np.array([c[f] == level for c in cells])) for f in factors for level in sorted({c[f] for c in cells})]
    is_base = [i == 0 or terms[i - 1][0] != factor for i, (factor, _, _) in enumerate(terms)]
    inputs = np.column_stack([np.ones(len(cells)), *[has for (_, _, has), base in zip(terms, is_base) if not base]])
    fitted = zip(*(v[1:].tolist() for v in fit_counts_logit(inputs, n, missed))) if cells else iter(())
    rows = []
    for (factor, level, has), base in zip(terms, is_base):
        figures = (1.0, None, None, None) if base else (None,) * 4
        coef, error = (math.nan, math.nan) if base else next(fitted)
        if not math.isnan(coef):
            figures = math.exp(coef), math.erfc(abs(coef / error) / math.sqrt(2)), math.exp(coef - Z_975 * error), math.exp(coef + Z_975 * error)
        rows.append((factor, str(level).lower() if isinstance(level, bool) else str(level), int(n[has].sum()), int(missed[has].sum()), *figures))
    return feats.sparkSession.createDataFrame(
        rows, "factor string, level string, appointments long, no_shows long, odds_ratio double, p_value double, ci_low double, ci_high double")


def no_show_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each patient and booking factor changes the odds of a missed appointment."""
    return odds_by_factors(appointment_features(spark, data_dir))


def lead_time_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shows, no-shows and the no-show rate per lead-time group."""
    f = appointment_features(spark, data_dir).filter(F.col("days_between_group").isNotNull())
    out = f.groupBy("days_between_group").agg(
        F.count(F.lit(1)).alias("appointments"),
        F.count_if(F.col("no_show") == 1).alias("no_shows"),
        F.count_if(F.col("no_show") == 0).alias("shows"))
    total = F.col("no_shows") + F.col("shows")
    return out.withColumn("no_show_rate", F.when(total > 0, F.col("no_shows") / total))


def appointment_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of each numeric
    appointment column."""
    return describe(read_input(spark, data_dir, "appointments"), NUMERIC_COLUMNS, exact=True)


def appointment_describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As appointment_describe, with quartiles from mergeable sketches whose
    rank error is about 1e-4 of the count: bounded memory per column however
    large the table."""
    return describe(read_input(spark, data_dir, "appointments"), NUMERIC_COLUMNS, exact=False)


def appointment_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and distinct appointments, patients (IDs compared as
    numbers) and neighbourhoods."""
    raw = read_input(spark, data_dir, "appointments")
    return raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("AppointmentID").alias("appointments"),
        F.count_distinct(F.col("PatientId").try_cast("decimal(38,6)")).alias("patients"),
        F.count_distinct("Neighbourhood").alias("neighbourhoods"))


def lead_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of lead days with their appointment counts."""
    return histogram(appointment_features(spark, data_dir), "days_between", 10, "appointments")


_FEATURES_SQL = """
  SELECT AppointmentID AS appointment_id, PatientId AS patient_id, Gender AS gender,
         strptime(ScheduledDay, '%Y-%m-%dT%H:%M:%SZ') AS scheduled_at,
         strptime(AppointmentDay, '%Y-%m-%dT%H:%M:%SZ') AS appointment_at,
         Age AS age, Neighbourhood AS neighborhood, Scholarship AS scholarship,
         Hipertension AS hypertension, Diabetes AS diabetes, Alcoholism AS alcoholism,
         Handcap AS handicap, SMS_received AS sms_received, No_show AS raw_no_show
  FROM appointments
"""

# Reference SQL (DuckDB) for the appointment features.
APPOINTMENT_FEATURES_SQL = f"""
WITH a AS ({_FEATURES_SQL}), d AS (
  SELECT *, CAST(date_diff('day', CAST(scheduled_at AS DATE), CAST(appointment_at AS DATE)) AS INTEGER) AS days_between
  FROM a
)
SELECT appointment_id, patient_id, gender, scheduled_at, appointment_at,
       CAST(hour(scheduled_at) AS INTEGER) AS scheduled_hour, days_between,
       CASE WHEN days_between > -1 AND days_between <= 0 THEN 'A: Same Day'
            WHEN days_between > 0 AND days_between <= 3 THEN 'B: 1-3 Days'
            WHEN days_between > 3 AND days_between <= 7 THEN 'C: 4-7 Days'
            WHEN days_between > 7 AND days_between <= 14 THEN 'D: 8-14 Days'
            WHEN days_between > 14 AND days_between <= 30 THEN 'E: 14-30 Days'
            WHEN days_between > 30 AND days_between <= 200 THEN 'F: 31+ Days' END AS days_between_group,
       age, CAST(CASE WHEN age IS NULL THEN NULL ELSE least(trunc(age / 10.0), 9) END AS INTEGER) AS generation,
       neighborhood, scholarship, hypertension, diabetes, alcoholism, handicap,
       coalesce(handicap > 0, false) AS is_handicapped, sms_received,
       CAST(CASE raw_no_show WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS INTEGER) AS no_show
FROM d
"""

# Reference SQL (DuckDB) for the eight-factor no-show report.
NO_SHOW_REPORT_SQL = f"""
WITH f AS ({APPOINTMENT_FEATURES_SQL}), l AS (
  SELECT 'gender' AS factor, gender AS level, no_show FROM f
  UNION ALL SELECT 'generation', CAST(generation AS VARCHAR), no_show FROM f
  UNION ALL SELECT 'scholarship', CAST(scholarship AS VARCHAR), no_show FROM f
  UNION ALL SELECT 'hypertension', CAST(hypertension AS VARCHAR), no_show FROM f
  UNION ALL SELECT 'diabetes', CAST(diabetes AS VARCHAR), no_show FROM f
  UNION ALL SELECT 'alcoholism', CAST(alcoholism AS VARCHAR), no_show FROM f
  UNION ALL SELECT 'is_handicapped', CASE WHEN is_handicapped THEN 'true' ELSE 'false' END, no_show FROM f
  UNION ALL SELECT 'sms_received', CAST(sms_received AS VARCHAR), no_show FROM f
)
SELECT factor, level, count(*) AS appointments, CAST(coalesce(sum(no_show), 0) AS BIGINT) AS no_shows,
       avg(no_show) AS no_show_rate
FROM l WHERE level IS NOT NULL GROUP BY factor, level
"""

# Reference SQL (DuckDB) for the lead-time group counts.
LEAD_TIME_BUCKET_COUNTS_SQL = f"""
WITH f AS ({APPOINTMENT_FEATURES_SQL})
SELECT days_between_group, count(*) AS appointments,
       count(*) FILTER (WHERE no_show = 1) AS no_shows,
       count(*) FILTER (WHERE no_show = 0) AS shows,
       CASE WHEN count(*) FILTER (WHERE no_show IN (0, 1)) > 0 THEN
         (count(*) FILTER (WHERE no_show = 1)) / (count(*) FILTER (WHERE no_show IN (0, 1)))::DOUBLE END AS no_show_rate
FROM f WHERE days_between_group IS NOT NULL GROUP BY days_between_group
"""

# Reference SQL (DuckDB) for the exact description of the numeric columns.
APPOINTMENT_DESCRIBE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean,
       CASE WHEN count({c}) >= 2 THEN stddev_samp({c}::DOUBLE) END AS std, min({c})::DOUBLE AS min,
       quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS q50,
       quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c})::DOUBLE AS max FROM appointments"""
    for c in NUMERIC_COLUMNS)

# Reference SQL (DuckDB) for the distinct counts.
APPOINTMENT_DISTINCT_COUNTS_SQL = """
SELECT count(*) AS rows, count(DISTINCT AppointmentID) AS appointments,
       count(DISTINCT TRY_CAST(PatientId AS DECIMAL(38, 6))) AS patients,
       count(DISTINCT Neighbourhood) AS neighbourhoods
FROM appointments
"""

# Reference SQL (DuckDB) for the ten-bin lead-time histogram.
LEAD_TIME_HISTOGRAM_SQL = f"""
WITH f AS ({APPOINTMENT_FEATURES_SQL}),
v AS (SELECT CAST(days_between AS DOUBLE) AS v FROM f WHERE days_between IS NOT NULL),
b AS (
  SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v
),
w AS (SELECT lo, hi, (hi - lo) / 10 AS width FROM b),
c AS (
  SELECT CAST(least(floor((v - lo) / width) + 1, 10) AS INTEGER) AS bin, count(*) AS n
  FROM v, w GROUP BY 1
)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * width AS low, lo + g.bin * width AS high,
       CAST(coalesce(c.n, 0) AS BIGINT) AS appointments
FROM w, range(1, 11) AS g(bin) LEFT JOIN c ON c.bin = g.bin
"""


# Groups of a patient's earlier appointments, by count.
HISTORY_EDGES = [(0, 0, "0"), (1, 1, "1"), (2, 2, "2"), (3, 5, "3-5"), (6, None, "6+")]


def no_show_by_history(feats: DataFrame) -> DataFrame:
    """No-show rate by how many earlier appointments the patient had
    (ordered by appointment time, booking time, then appointment ID; patient
    IDs compared as numbers)."""
    from tessera.operators.relational import row_number_within
    keyed = feats.withColumn("_patient", F.col("patient_id").try_cast("decimal(38,6)"))
    numbered = row_number_within(keyed.filter(F.col("_patient").isNotNull()), ["_patient"],
                                 ["appointment_at", "scheduled_at", "appointment_id"], "_n")
    earlier = F.col("_n") - 1
    group = None
    for lo, hi, label in HISTORY_EDGES:
        cond = (earlier >= lo) if hi is None else earlier.between(lo, hi)
        group = F.when(cond, label) if group is None else group.when(cond, label)
    return (numbered.withColumn("earlier_appointments", group)
            .groupBy("earlier_appointments")
            .agg(F.count(F.lit(1)).alias("appointments"),
                 F.coalesce(F.sum("no_show"), F.lit(0)).cast("long").alias("no_shows"),
                 F.avg("no_show").alias("no_show_rate")))


def no_show_by_patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """No-show counts and rate by the number of the patient's earlier
    appointments (0, 1, 2, 3-5, 6+)."""
    return no_show_by_history(appointment_features(spark, data_dir))


# Reference SQL (DuckDB) for no-shows by the patient's earlier appointments.
NO_SHOW_BY_PATIENT_HISTORY_SQL = f"""
WITH f AS ({APPOINTMENT_FEATURES_SQL}),
n AS (
  SELECT no_show, row_number() OVER (PARTITION BY TRY_CAST(patient_id AS DECIMAL(38, 6))
                                     ORDER BY appointment_at, scheduled_at, appointment_id) - 1 AS earlier
  FROM f WHERE TRY_CAST(patient_id AS DECIMAL(38, 6)) IS NOT NULL
)
SELECT CASE WHEN earlier = 0 THEN '0' WHEN earlier = 1 THEN '1' WHEN earlier = 2 THEN '2'
            WHEN earlier BETWEEN 3 AND 5 THEN '3-5' ELSE '6+' END AS earlier_appointments,
       count(*) AS appointments, CAST(coalesce(sum(no_show), 0) AS BIGINT) AS no_shows,
       avg(no_show) AS no_show_rate
FROM n GROUP BY 1
"""
