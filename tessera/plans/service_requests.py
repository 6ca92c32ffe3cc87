"""City service requests: extraction windows, landing, current versions and
the star-schema warehouse (five dimensions and one fact).

Pipeline: extraction runs are landed as JSON folders (one per run date),
read back with the fixed schema, and loaded.  The full load builds the star
schema in the layers raw, staging and prod.  The daily load adds one run at a
time to a log of loads, from which dimensions with stable keys and the current
fact are read; the stream load does the same for runs as they land, under a
checkpoint.  All three give the same fact.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.relational import keep_last
from tessera.operators.warehouse import (UNKNOWN_ID, UNKNOWN_KEY, Dimension, append_loads, applied_loads, build_dimension,
                                         load_history, lookup, stored_records)
from tessera.session import fresh_dir
from tessera.sources.catalog import Layers
from tessera.sources.landing import RUN_COLUMNS, land_runs, read_landed, with_run_columns
from tessera.sources.schemas import SERVICE_REQUESTS
from tessera.sources.tables import read_input

SOURCE_COLUMNS = [f.name for f in SERVICE_REQUESTS.fields]
REQUIRED = ["unique_id", "created_date"]
# Version order of rows: later extraction wins, ties broken by request ID, then by load.
ORDER = ["extracted_at", "unique_id", "load"]

# bbl as a 64-bit lot number when it is exactly ten digits, else NULL.
LOT_NUMBER_SQL = "CASE WHEN bbl RLIKE '^[0-9]{10}$' THEN CAST(bbl AS BIGINT) END"


def lot_number():
    return F.expr(LOT_NUMBER_SQL)


DIMENSIONS = [
    Dimension("dim_complaint_type", "complaint_type_id", "complaint_type", "complaint_type",
              {"descriptor": "descriptor"}),
    Dimension("dim_agency", "agency_id", "agency", "agency", {"agency_name": "agency_name"}),
    Dimension("dim_status", "status_id", "status", "status"),
    Dimension("dim_submission_channel", "submission_channel_id", "submission_channel",
              "open_data_channel_type"),
    Dimension("dim_location", "bbl_id", "bbl_id", LOT_NUMBER_SQL,
              {c: c for c in ["incident_address", "city", "borough", "community_board", "incident_zip",
                              "latitude", "longitude"]},
              natural_id=True, unknown_attrs={"incident_address": "Unknown"}),
]
DIMS = {d.name: d for d in DIMENSIONS}

DIM_SCHEMAS = {
    "dim_complaint_type": "complaint_type_id long, complaint_type string, descriptor string",
    "dim_agency": "agency_id long, agency string, agency_name string",
    "dim_status": "status_id long, status string",
    "dim_submission_channel": "submission_channel_id long, submission_channel string",
    "dim_location": ("bbl_id long, incident_address string, city string, borough string, community_board string, "
                     "incident_zip string, latitude double, longitude double"),
}
FACT = "fact_service_request"
FACT_SCHEMA = ("service_request_id string, complaint_type_id long, agency_id long, status_id long, "
               "submission_channel_id long, bbl_id long, created_date timestamp_ntz, closed_date timestamp_ntz, "
               "resolution_action_updated_date timestamp_ntz, resolution_description string, "
               "extracted_at timestamp_ntz")
# What the fact is made from.
FACT_SOURCE = ["unique_id", "complaint_type", "agency", "status", "open_data_channel_type", "bbl", "created_date", "closed_date",
               "resolution_action_updated_date", "resolution_description", "extracted_at"]
RESOLVED_COLUMNS = ["service_request_id", "complaint_type", "agency", "status", "submission_channel", "bbl_id",
                    "created_date", "closed_date", "resolution_action_updated_date", "resolution_description"]


# ---------------------------------------------------------------- extraction

def extract_window(requests: DataFrame, start: str, end: str) -> DataFrame:
    """Rows closed on a calendar date from ``start`` through ``end``.

    Written as a half-open timestamp range so the bounds reach the Parquet
    scan as pushed filters.
    """
    lo = F.lit(start).cast("date").cast("timestamp_ntz")
    hi = F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz")
    return requests.filter((F.col("closed_date") >= lo) & (F.col("closed_date") < hi))


def service_extract_window(spark: SparkSession, data_dir: str, start_date: str = "2024-03-01",
                           end_date: str = "2024-03-31") -> DataFrame:
    """Every row closed within the window, both ends inclusive, as extracted."""
    return extract_window(read_input(spark, data_dir, "service_requests"), start_date, end_date)


def latest_versions(requests: DataFrame) -> DataFrame:
    """Each request's row with the greatest extracted_at."""
    return keep_last(requests, "unique_id", ["extracted_at"])


def service_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every service request."""
    return latest_versions(read_input(spark, data_dir, "service_requests")).select(*SOURCE_COLUMNS)


def service_latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the most recent extraction run only, one per request.

    The run date is one aggregate; the run's rows are then read through a
    timestamp range that the Parquet scan uses to skip earlier row groups.
    """
    req = read_input(spark, data_dir, "service_requests")
    last_day = req.select(F.to_date(F.max("extracted_at"))).scalar()
    lo = last_day.cast("timestamp_ntz")
    run = req.filter((F.col("extracted_at") >= lo) & (F.col("extracted_at") < F.date_add(last_day, 1).cast("timestamp_ntz")))
    return keep_last(run, "unique_id", ["extracted_at"]).select(*SOURCE_COLUMNS)


# ---------------------------------------------------------------- landing

def last_of_run(runs: DataFrame) -> DataFrame:
    return keep_last(runs, [*RUN_COLUMNS, "unique_id"], ["extracted_at"])


def run_records(requests: DataFrame) -> DataFrame:
    """One record per request per run date (the greatest extracted_at)."""
    return last_of_run(with_run_columns(requests, "extracted_at"))


def land(spark: SparkSession, data_dir: str, root: str, replace: bool = True) -> None:
    land_runs(with_run_columns(read_input(spark, data_dir, "service_requests"), "extracted_at"), root, replace, last_of_run)


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, SERVICE_REQUESTS, REQUIRED)


def service_land_batches(spark: SparkSession, data_dir: str, root: str | None = None,
                         replace: bool = True) -> DataFrame:
    """Land each extraction run in its own year/month/day folder and read the
    landed records back."""
    root = root or fresh_dir(spark, "service-landing")
    land(spark, data_dir, root, replace)
    return read_runs(spark, root).select(*SOURCE_COLUMNS, *RUN_COLUMNS)


# ---------------------------------------------------------------- warehouse

def resolve_fact(rows: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows from request versions: dimension IDs by natural key, -1 for
    NULL or unknown keys; the lot number is its own key."""
    df = rows.select(F.col("unique_id").alias("service_request_id"), "complaint_type", "agency", "status",
                     F.col("open_data_channel_type").alias("submission_channel"),
                     lot_number().alias("_bbl"), "created_date", "closed_date",
                     "resolution_action_updated_date", "resolution_description", "extracted_at")
    for name in ["dim_complaint_type", "dim_agency", "dim_status", "dim_submission_channel"]:
        d = DIMS[name]
        df = lookup(df, dims[name], d.key_col, d.id_col)
    df = df.withColumn("bbl_id", F.coalesce(F.col("_bbl"), F.lit(UNKNOWN_ID)).cast("long"))
    return df.select(*[c.split(" ")[0] for c in FACT_SCHEMA.split(", ")])


def resolved(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The fact with each dimension ID replaced by its member's natural key."""
    out = fact
    for name in ["dim_complaint_type", "dim_agency", "dim_status", "dim_submission_channel"]:
        d = DIMS[name]
        keys = dims[name].select(F.col(d.id_col).alias("_id"), F.col(d.key_col).alias(d.key_col))
        out = out.join(keys, out[d.id_col] == keys["_id"], "left").drop("_id")
    return out.select(*RESOLVED_COLUMNS)


def star(records: DataFrame) -> dict[str, DataFrame]:
    """The five dimensions and the current fact of records with a ``load`` number."""
    tables = {name: build_dimension(records, d, ORDER, "load", DIM_SCHEMAS[name]) for name, d in DIMS.items()}
    return tables | {FACT: resolve_fact(keep_last(records.select(*FACT_SOURCE, "load"), "unique_id", ["extracted_at", "load"]), tables)}


def production_fact(tables: dict[str, DataFrame]) -> DataFrame:
    return resolved(tables[FACT], tables)


def full_load(records: DataFrame, layers: Layers) -> dict[str, DataFrame]:
    """Create and fill all tables of new layers; returns those of prod.

    ``records`` name in ``replaced_at`` when a request's next version was extracted.
    Dimensions are staged first and the fact is resolved against them; staged
    tables are then copied to production tables of the same schema.
    """
    layers.create_table("raw", "service_request", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SERVICE_REQUESTS.fields))
    schemas = DIM_SCHEMAS | {FACT: FACT_SCHEMA}
    for layer in ("staging", "prod"):
        for name, schema in schemas.items():
            layers.create_table(layer, name, schema)

    replaced = F.col("replaced_at")

    def stage(name: str) -> None:
        layers.insert("staging", name, build_dimension(records, DIMS[name], ORDER, "load", DIM_SCHEMAS[name]))

    def publish(name: str) -> None:
        layers.insert("prod", name, layers.table("staging", name))

    with ThreadPoolExecutor(len(schemas)) as pool:
        raw = pool.submit(layers.insert, "raw", "service_request", records.filter(replaced.isNull() | (F.to_date(replaced) > F.to_date("extracted_at"))))
        list(pool.map(stage, DIMS))
        staged = {name: layers.table("staging", name) for name in DIMS}
        layers.insert("staging", FACT, resolve_fact(records.filter(replaced.isNull()), staged))
        list(pool.map(publish, schemas))
        raw.result()
    return {name: layers.table("prod", name) for name in schemas}


def landed_records(spark: SparkSession, data_dir: str, purpose: str) -> DataFrame:
    """Land every run as extracted and read the landed records into one Parquet table, as load 1.

    A request's earlier versions within a run stay, since they can hold dimension
    members that its last version lacks.  Each record gets the time of the request's next
    one as ``replaced_at``, from which every load tells the versions that it needs.
    """
    root = fresh_dir(spark, purpose)
    land_runs(with_run_columns(read_input(spark, data_dir, "service_requests"), "extracted_at"), f"{root}/landing")
    replaced = F.lead("extracted_at").over(Window.partitionBy("unique_id").orderBy("extracted_at"))
    (read_runs(spark, f"{root}/landing").select(*SOURCE_COLUMNS, F.lit(1).alias("load"), replaced.alias("replaced_at"))
     .write.parquet(f"{root}/records"))
    return spark.read.parquet(f"{root}/records")


def service_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all runs, load them into the star schema, publish, and return the
    production fact resolved to natural keys."""
    layers = Layers(spark, "service")
    layers.create()
    return production_fact(full_load(landed_records(spark, data_dir, "service-full-load"), layers))


def service_warehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop a warehouse that holds all runs but the latest, build it anew from all, and count the rows of its tables."""
    records = landed_records(spark, data_dir, "service-rebuild")
    layers = Layers(spark, "service")
    layers.create()
    latest = records.select(F.to_date(F.max("extracted_at")).cast("timestamp_ntz")).scalar()
    earlier = records.filter(F.col("extracted_at") < latest)
    full_load(earlier.withColumn("replaced_at", F.when(F.col("replaced_at") < latest, F.col("replaced_at"))), layers)
    layers.drop()
    layers.create()
    full_load(records, layers)
    return layers.row_counts()


def fact_by_month(fact: DataFrame) -> DataFrame:
    """Requests opened and closed per calendar month and complaint type."""
    def event(column: str, opened: int) -> Column:
        return F.struct(F.trunc(column, "month").alias("month"), F.lit(opened).alias("opened"), F.lit(1 - opened).alias("closed"))

    events = fact.select("complaint_type", F.inline(F.array(event("created_date", 1), event("closed_date", 0))))
    return (events.filter(F.col("month").isNotNull()).groupBy("month", "complaint_type")
            .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed")))


def service_fact_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly openings and closings per complaint type, from the published fact of a full load."""
    layers = Layers(spark, "service")
    layers.create()
    return fact_by_month(production_fact(full_load(landed_records(spark, data_dir, "service-by-month"), layers)))


# ---------------------------------------------------------------- daily loads

def load_runs(rows: DataFrame, root: str) -> int:
    """Load the runs in landed ``rows`` that the log lacks, one commit a run and in date
    order; returns their number.

    A batch key holds a sum of the run's row hashes, so a run landed again unchanged is
    known and a corrected one is a new batch.  Without new runs no table is touched.
    """
    run_date = F.make_date(*RUN_COLUMNS)
    key = F.concat_ws("-", "run_date", F.sum(F.xxhash64(*SOURCE_COLUMNS).cast("decimal(20,0)")))
    found = rows.groupBy(run_date.alias("run_date")).agg(key.alias("batch_key"))
    known = applied_loads(rows.sparkSession, root).groupBy("run_date").agg(F.max_by("batch_key", "load").alias("batch_key"))
    batches = [tuple(row) for row in found.join(known, ["run_date", "batch_key"], "left_anti").orderBy("run_date").collect()]
    if batches:
        append_loads(rows.filter(run_date.isin([day for day, _ in batches])).select(*SOURCE_COLUMNS, *RUN_COLUMNS), root, batches, run_date)
    return len(batches)


def reload(rows: DataFrame, root: str) -> None:
    """Load all landed ``rows`` in one go; earlier loads, and which runs they held, no longer count."""
    append_loads(rows.select(*SOURCE_COLUMNS, *RUN_COLUMNS), root, [(None, "full")], F.lit(None), is_full=True)


def daily_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of a new log after all runs of the input have been landed and loaded."""
    root = fresh_dir(spark, "service-daily")
    land(spark, data_dir, f"{root}/landing")
    load_runs(read_runs(spark, f"{root}/landing"), root)
    return stored_records(spark, root, SERVICE_REQUESTS)


def service_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed run, one at a time and in date order, into an initially
    empty warehouse and return the production fact resolved to natural keys."""
    return production_fact(star(daily_warehouse(spark, data_dir)))


def changes_by_load(records: DataFrame) -> DataFrame:
    """What each daily load changed in the fact: requests inserted, updated and left as they were."""
    def key(column: str) -> Column:
        return F.coalesce(column, F.lit(UNKNOWN_KEY))

    values = [key("complaint_type"), key("agency"), key("status"), key("open_data_channel_type"), F.coalesce(lot_number(), F.lit(UNKNOWN_ID)),
              *map(F.col, ["created_date", "closed_date", "resolution_action_updated_date", "resolution_description"])]
    return load_history(keep_last(records.select(*FACT_SOURCE, "load", "run_date"), ["load", "unique_id"], ["extracted_at"]), "unique_id", "extracted_at", values)


def service_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per daily load of all runs: its records, what they changed, and the size of the fact afterwards."""
    return changes_by_load(daily_warehouse(spark, data_dir)).drop("load")


# ---------------------------------------------------------------- dimensions

def build_and_publish_dimension(rows: DataFrame, name: str, layers: Layers) -> DataFrame:
    """Build one dimension from every request row, stage it, publish it, and
    return the production table."""
    for layer in ("staging", "prod"):
        layers.create_table(layer, name, DIM_SCHEMAS[name])
    layers.insert("staging", name, build_dimension(rows.withColumn("load", F.lit(1)), DIMS[name], ORDER, "load", DIM_SCHEMAS[name]))
    layers.insert("prod", name, layers.table("staging", name))
    return layers.table("prod", name)


def _dimension_query(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    layers = Layers(spark, "service")
    layers.create()
    return build_and_publish_dimension(read_input(spark, data_dir, "service_requests"), name, layers)


def service_dim_complaint_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint-type dimension: one member per type plus (-1, 'Unknown')."""
    return _dimension_query(spark, data_dir, "dim_complaint_type")


def service_dim_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agency dimension: one member per agency code with its latest name."""
    return _dimension_query(spark, data_dir, "dim_agency")


def service_dim_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status dimension."""
    return _dimension_query(spark, data_dir, "dim_status")


def service_dim_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submission-channel dimension, from the open-data channel type."""
    return _dimension_query(spark, data_dir, "dim_submission_channel")


def service_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location dimension keyed by the ten-digit lot number itself."""
    return _dimension_query(spark, data_dir, "dim_location")


_LATEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY extracted_at DESC) AS rn FROM service_requests
) WHERE rn = 1
"""

# Reference SQL (DuckDB) for the current version of each request.
SERVICE_LATEST_VERSIONS_SQL = _LATEST_SQL

# Reference SQL (DuckDB) for the extraction window.
SERVICE_EXTRACT_WINDOW_SQL = """
SELECT * FROM service_requests
WHERE CAST(closed_date AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
"""

# Reference SQL (DuckDB) for the latest run.
SERVICE_LATEST_BATCH_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY extracted_at DESC) AS rn FROM service_requests
  WHERE CAST(extracted_at AS DATE) = (SELECT CAST(max(extracted_at) AS DATE) FROM service_requests)
) WHERE rn = 1
"""

# Reference SQL (DuckDB) for the landed records.
SERVICE_LAND_BATCHES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, CAST(year(extracted_at) AS INTEGER) AS year, CAST(month(extracted_at) AS INTEGER) AS month,
         CAST(day(extracted_at) AS INTEGER) AS day,
         row_number() OVER (PARTITION BY unique_id, CAST(extracted_at AS DATE) ORDER BY extracted_at DESC) AS rn
  FROM service_requests
) WHERE rn = 1
"""


def _dim_sql(key: str, id_col: str, attrs: list[str], out_key: str | None = None) -> str:
    out_key = out_key or key
    attr_sel = "".join(f", arg_max_null({a}, (extracted_at, unique_id)) AS {a}" for a in attrs)
    attr_null = "".join(f", NULL AS {a}" for a in attrs)
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {out_key}) AS BIGINT) AS {id_col}, * FROM (
  SELECT {key} AS {out_key}{attr_sel} FROM service_requests WHERE {key} IS NOT NULL GROUP BY {key}
)
UNION ALL SELECT -1, 'Unknown'{attr_null}
"""


# Reference SQL (DuckDB) for the complaint-type dimension (IDs are open; the
# check compares members and attributes).
SERVICE_DIM_COMPLAINT_TYPE_SQL = _dim_sql("complaint_type", "complaint_type_id", ["descriptor"])
# Reference SQL (DuckDB) for the agency dimension.
SERVICE_DIM_AGENCY_SQL = _dim_sql("agency", "agency_id", ["agency_name"])
# Reference SQL (DuckDB) for the status dimension.
SERVICE_DIM_STATUS_SQL = _dim_sql("status", "status_id", [])
# Reference SQL (DuckDB) for the submission-channel dimension.
SERVICE_DIM_CHANNEL_SQL = _dim_sql("open_data_channel_type", "submission_channel_id", [], "submission_channel")

_LOC_ATTRS = ["incident_address", "city", "borough", "community_board", "incident_zip", "latitude", "longitude"]

# Reference SQL (DuckDB) for the location dimension.
SERVICE_DIM_LOCATION_SQL = f"""
SELECT CAST(bbl AS BIGINT) AS bbl_id{"".join(f", arg_max_null({a}, (extracted_at, unique_id)) AS {a}" for a in _LOC_ATTRS)}
FROM service_requests WHERE regexp_full_match(bbl, '[0-9]{{10}}') GROUP BY bbl
UNION ALL SELECT -1, 'Unknown', NULL, NULL, NULL, NULL, NULL, NULL
"""

# Reference SQL (DuckDB) for the published fact resolved to natural keys.
SERVICE_FULL_LOAD_SQL = f"""
SELECT unique_id AS service_request_id, coalesce(complaint_type, 'Unknown') AS complaint_type,
       coalesce(agency, 'Unknown') AS agency, coalesce(status, 'Unknown') AS status,
       coalesce(open_data_channel_type, 'Unknown') AS submission_channel,
       CASE WHEN regexp_full_match(bbl, '[0-9]{{10}}') THEN CAST(bbl AS BIGINT) ELSE -1 END AS bbl_id,
       created_date, closed_date, resolution_action_updated_date, resolution_description
FROM ({_LATEST_SQL})
"""
SERVICE_INCREMENTAL_LOAD_SQL = SERVICE_FULL_LOAD_SQL
SERVICE_STREAM_LOAD_SQL = SERVICE_FULL_LOAD_SQL

# Reference SQL (DuckDB) for what each daily load changed.
SERVICE_LOAD_HISTORY_SQL = f"""
WITH batches AS (
  SELECT CAST(extracted_at AS DATE) AS run_date, unique_id,
         row(coalesce(complaint_type, 'Unknown'), coalesce(agency, 'Unknown'), coalesce(status, 'Unknown'),
             coalesce(open_data_channel_type, 'Unknown'), CASE WHEN regexp_full_match(bbl, '[0-9]{{10}}') THEN CAST(bbl AS BIGINT) ELSE -1 END,
             created_date, closed_date, resolution_action_updated_date, resolution_description) AS vals
  FROM service_requests
  QUALIFY row_number() OVER (PARTITION BY unique_id, CAST(extracted_at AS DATE) ORDER BY extracted_at DESC) = 1
),
steps AS (
  SELECT *, lag(vals) OVER w AS before, row_number() OVER w AS version FROM batches WINDOW w AS (PARTITION BY unique_id ORDER BY run_date)
),
counts AS (
  SELECT run_date, count(*) AS records, count(*) FILTER (version = 1) AS inserted,
         count(*) FILTER (version > 1 AND vals IS DISTINCT FROM before) AS updated,
         count(*) FILTER (version > 1 AND vals IS NOT DISTINCT FROM before) AS unchanged
  FROM steps GROUP BY run_date
)
SELECT *, CAST(sum(inserted) OVER (ORDER BY run_date) AS BIGINT) AS fact_rows FROM counts
"""

# Reference SQL (DuckDB) for the tables of a rebuilt warehouse.
SERVICE_WAREHOUSE_REBUILD_SQL = f"""
WITH sizes AS (
  SELECT 'service_request' AS table_name, count(*) AS "rows" FROM ({SERVICE_LAND_BATCHES_SQL})
  UNION ALL SELECT 'fact_service_request', count(DISTINCT unique_id) FROM service_requests
  UNION ALL SELECT 'dim_complaint_type', 1 + count(DISTINCT complaint_type) FROM service_requests
  UNION ALL SELECT 'dim_agency', 1 + count(DISTINCT agency) FROM service_requests
  UNION ALL SELECT 'dim_status', 1 + count(DISTINCT status) FROM service_requests
  UNION ALL SELECT 'dim_submission_channel', 1 + count(DISTINCT open_data_channel_type) FROM service_requests
  UNION ALL SELECT 'dim_location', 1 + count(DISTINCT bbl) FILTER (regexp_full_match(bbl, '[0-9]{{10}}')) FROM service_requests
)
SELECT layer, table_name, "rows" FROM sizes, (VALUES ('raw'), ('staging'), ('prod')) layers(layer)
WHERE (layer = 'raw') = (table_name = 'service_request')
"""

# Reference SQL (DuckDB) for the monthly report.
SERVICE_FACT_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', day) AS DATE) AS month, complaint_type,
       CAST(sum(opened) AS BIGINT) AS opened, CAST(sum(1 - opened) AS BIGINT) AS closed
FROM (SELECT complaint_type, created_date AS day, 1 AS opened FROM ({SERVICE_FULL_LOAD_SQL})
      UNION ALL SELECT complaint_type, closed_date, 0 FROM ({SERVICE_FULL_LOAD_SQL}))
WHERE day IS NOT NULL GROUP BY ALL
"""


# ---------------------------------------------------------------- analysis

def resolution_by_type(requests: DataFrame) -> DataFrame:
    """Per complaint type of the current versions ('Unknown' when NULL):
    requests, closed and open counts, and the exact median and 90th
    percentile of hours from creation to close over closed requests.

    The complaint types are heavily skewed; the quantiles use the
    range-partitioned rank method, so the largest type is still spread over
    many tasks.
    """
    from tessera.operators.aggregates import exact_quantiles
    cur = latest_versions(requests.select("unique_id", "complaint_type", "created_date", "closed_date",
                                          "extracted_at"))
    cur = cur.withColumn("complaint_type", F.coalesce("complaint_type", F.lit("Unknown")))
    hours = F.timestamp_diff("MICROSECOND", F.col("created_date"), F.col("closed_date")) / 3.6e9
    counts = cur.groupBy("complaint_type").agg(
        F.count(F.lit(1)).alias("requests"), F.count("closed_date").alias("closed"))
    qs = exact_quantiles(cur.withColumn("hours", hours), ["complaint_type"], "hours", [0.5, 0.9],
                         ["median_hours", "p90_hours"]).drop("n")
    return (counts.join(qs, "complaint_type", "left")
            .select("complaint_type", "requests", "closed",
                    (F.col("requests") - F.col("closed")).alias("open"), "median_hours", "p90_hours"))


def service_resolution_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request counts and resolution-time percentiles per complaint type."""
    return resolution_by_type(read_input(spark, data_dir, "service_requests"))


# Reference SQL (DuckDB) for resolution times per complaint type.
SERVICE_RESOLUTION_BY_TYPE_SQL = f"""
WITH cur AS ({_LATEST_SQL}),
h AS (
  SELECT coalesce(complaint_type, 'Unknown') AS complaint_type, closed_date,
         (epoch_us(closed_date) - epoch_us(created_date)) / 3.6e9 AS hours
  FROM cur
)
SELECT complaint_type, count(*) AS requests, count(closed_date) AS closed,
       count(*) - count(closed_date) AS open,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM h GROUP BY complaint_type
"""
