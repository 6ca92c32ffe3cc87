"""Whole-table jobs: profiles of every input table and SQL over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.aggregates import profile
from tessera.sources.catalog import run_sql
from tessera.sources.schemas import INPUT_SCHEMAS
from tessera.sources.tables import read_input

TABLES = list(INPUT_SCHEMAS)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and column: position, type, row count, non-null and null
    counts.  Each table is scanned once by a single aggregate."""
    out = None
    for name in TABLES:
        p = profile(read_input(spark, data_dir, name), name)
        out = p if out is None else out.unionByName(p)
    return out


# Default statement: row counts of all input tables.
DEFAULT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {{{name}}}" for name in TABLES)


def sql_over_tables(spark: SparkSession, data_dir: str, sql: str = DEFAULT_SQL) -> DataFrame:
    """Run user SQL in which ``{table}`` names any input table."""
    return run_sql(spark, sql, **{name: read_input(spark, data_dir, name) for name in TABLES
                                  if "{" + name + "}" in sql})


# Reference SQL (DuckDB) for the default statement.
SQL_OVER_TABLES_SQL = DEFAULT_SQL.replace("{", "").replace("}", "")
