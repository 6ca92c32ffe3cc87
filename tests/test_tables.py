import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tessera.plans import tables as tb
from tests.compare import assert_same


def test_profile_laws_and_file_order(spark, odd_dir):
    prof = tb.table_profile(spark, odd_dir).collect()
    by_table = {}
    for r in prof:
        assert r.non_null_count + r.null_count == r.row_count
        by_table.setdefault(r.table_name, []).append(r)
    for name, rows in by_table.items():
        stored = pq.read_schema(f"{odd_dir}/{name}.parquet").names
        assert [r.column_name for r in sorted(rows, key=lambda r: r.position)] == stored
        assert len({r.row_count for r in rows}) == 1
        assert rows[0].row_count == pq.ParquetFile(f"{odd_dir}/{name}.parquet").metadata.num_rows
    types = {(r.table_name, r.column_name): r.data_type for r in prof}
    assert types[("service_requests", "created_date")] == "TIMESTAMP_NTZ"
    assert types[("liked_videos", "items")].startswith("ARRAY<STRUCT<id: STRING")


def test_profile_counts_nulls(spark, odd_dir):
    prof = {(r.table_name, r.column_name): r for r in tb.table_profile(spark, odd_dir).collect()}
    df = tb.read_input(spark, odd_dir, "messages")
    assert prof[("messages", "text")].null_count == df.filter(F.col("text").isNull()).count()


def test_sql_over_tables(spark, sf001):
    assert_same(tb.sql_over_tables(spark, sf001), tb.SQL_OVER_TABLES_SQL, sf001)
    custom = tb.sql_over_tables(spark, sf001, "SELECT count(*) AS n FROM {soccer_teams} WHERE team_fifa_api_id IS NULL")
    assert custom.first().n >= 0
