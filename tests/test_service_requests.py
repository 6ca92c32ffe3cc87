import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tessera.plans import service_requests as sr
from tessera.sources.schemas import SERVICE_REQUESTS
from tests.compare import assert_same


def _rows(spark, rows):
    """Service requests made up for the test; unset fields are NULL."""
    full = []
    for r in rows:
        rec = {f.name: None for f in SERVICE_REQUESTS.fields}
        rec.update(r)
        full.append(tuple(rec[f.name] for f in SERVICE_REQUESTS.fields))
    return spark.createDataFrame(full, SERVICE_REQUESTS)


def test_simple_queries_match_sql(spark, sf001, odd_dir):
    pairs = [
        (sr.service_latest_versions, sr.SERVICE_LATEST_VERSIONS_SQL),
        (sr.service_extract_window, sr.SERVICE_EXTRACT_WINDOW_SQL),
        (sr.service_latest_batch, sr.SERVICE_LATEST_BATCH_SQL),
        (sr.service_land_batches, sr.SERVICE_LAND_BATCHES_SQL),
    ]
    for d in (sf001, odd_dir):
        for fn, sql in pairs:
            assert_same(fn(spark, d), sql, d)


def test_extract_window_midnight_and_open(spark):
    t = dt.datetime
    df = _rows(spark, [
        {"unique_id": "1", "created_date": t(2024, 2, 1), "closed_date": t(2024, 3, 31, 0, 0), "extracted_at": t(2024, 4, 1)},
        {"unique_id": "2", "created_date": t(2024, 2, 1), "closed_date": t(2024, 4, 1, 0, 0), "extracted_at": t(2024, 4, 1)},
        {"unique_id": "3", "created_date": t(2024, 2, 1), "closed_date": None, "extracted_at": t(2024, 4, 1)},
        {"unique_id": "4", "created_date": t(2024, 2, 1), "closed_date": t(2024, 3, 1, 0, 0), "extracted_at": t(2024, 4, 1)},
    ])
    assert sorted(r.unique_id for r in sr.extract_window(df, "2024-03-01", "2024-03-31").collect()) == ["1", "4"]


def test_dimensions_and_full_load_match_sql(spark, sf001):
    pairs = [
        (sr.service_dim_complaint_type, sr.SERVICE_DIM_COMPLAINT_TYPE_SQL),
        (sr.service_dim_agency, sr.SERVICE_DIM_AGENCY_SQL),
        (sr.service_dim_status, sr.SERVICE_DIM_STATUS_SQL),
        (sr.service_dim_channel, sr.SERVICE_DIM_CHANNEL_SQL),
        (sr.service_dim_location, sr.SERVICE_DIM_LOCATION_SQL),
        (sr.service_full_load, sr.SERVICE_FULL_LOAD_SQL),
    ]
    for fn, sql in pairs:
        assert_same(fn(spark, sf001), sql, sf001)


def _files(root):
    return {str(p): p.stat().st_mtime_ns for p in Path(root).rglob("*.parquet")}


def _first_runs(spark, data_dir, days):
    """The input's rows of its first run dates."""
    rows = sr.read_input(spark, data_dir, "service_requests")
    dates = [r[0] for r in rows.select(F.to_date("extracted_at").alias("d")).distinct().orderBy("d").limit(days).collect()]
    return rows.filter(F.to_date("extracted_at").isin(dates)), dates


def test_landed_records_name_when_they_were_replaced(spark, scratch):
    t = dt.datetime
    _rows(spark, [{"unique_id": i, "created_date": t(2024, 1, 1), "extracted_at": t(2024, 1, day)} for i, day in [("1", 2), ("1", 4), ("2", 3)]]
          ).write.parquet(f"{scratch}/service_requests.parquet")
    found = sr.landed_records(spark, scratch, "replaced").select("unique_id", "extracted_at", "replaced_at").collect()
    assert set(map(tuple, found)) == {("1", t(2024, 1, 2), t(2024, 1, 4)), ("1", t(2024, 1, 4), None), ("2", t(2024, 1, 3), None)}


def test_rebuilt_warehouse_holds_only_the_new_load(spark, odd_dir):
    assert_same(sr.service_warehouse_rebuild(spark, odd_dir), sr.SERVICE_WAREHOUSE_REBUILD_SQL, odd_dir)


def test_registered_daily_queries(spark, sf0001):
    assert_same(sr.service_incremental_load(spark, sf0001), sr.SERVICE_INCREMENTAL_LOAD_SQL, sf0001)
