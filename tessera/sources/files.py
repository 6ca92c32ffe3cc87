"""File sources and sinks: CSV, JSON records, text dumps and tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# What stands for a backslash and for line breaks in files of one record a line.
ESCAPES = {"\\": "\\s", "\n": "\\n", "\r": "\\r"}
# Never the result of escaping, so no text reads as NULL.
NULL_MARK = "\\N"


def escaped(text: Column) -> Column:
    """The text on one line."""
    for character, mark in ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(mark))
    return text


def unescaped(text: Column) -> Column:
    for character, mark in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(mark), F.lit(character))
    return text


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """CSV with a header row; types from ``schema``, or inferred when absent."""
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def dump_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write CSV from which `load_csv` restores every value, NULL and empty text apart.

    A record never spans lines, so large files can be read in parts.
    """
    texts = {f.name: escaped(F.col(f.name)) for f in df.schema.fields if isinstance(f.dataType, StringType)}
    (df.withColumns(texts).write.partitionBy(*(partition_by or [])).options(**CSV_OPTIONS).csv(path))


def load_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read what `dump_csv` wrote; a malformed record fails the job."""
    df = spark.read.schema(schema).options(**CSV_OPTIONS, mode="FAILFAST").csv(path)
    return df.withColumns({f.name: unescaped(F.col(f.name)) for f in schema.fields if isinstance(f.dataType, StringType)})


CSV_OPTIONS = {"header": True, "escape": '"', "nullValue": NULL_MARK, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_text(df: DataFrame, column: str, path: str, mode: str = "overwrite") -> None:
    """Write one line per non-NULL value of a text column as UTF-8 text files; line breaks in texts are escaped.

    The default mode replaces whatever the folder held, so a rerun never
    appends a second copy.
    """
    (df.select(escaped(F.col(column).cast("string")).alias("value")).filter(F.col("value").isNotNull())
     .write.mode(mode).text(path))


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the texts that `write_text` wrote, one row (``value``) each."""
    return spark.read.text(path).select(unescaped(F.col("value")).alias("value"))


def write_table(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet",
                partition_by: list[str] | None = None) -> None:
    """Replace or append to a table stored at ``path``."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
