"""File sources and sinks: JSON lines, CSV, category lists and Parquet tables.

Writers return the table read back from storage, which cuts the lineage: later
stages start from the stored files instead of recomputing the whole plan, and a
lost executor only costs the tasks of the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# JSON keeps timestamps to the microsecond, as Spark stores them.
JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_jsonl(spark: SparkSession, pattern: str, schema: str, damaged_col: str | None = None) -> DataFrame:
    """Read every JSON-lines shard matching ``pattern`` with a declared schema.

    Lines that do not fit it are kept as they stand in ``damaged_col`` if that is given.
    """
    reader = spark.read.option("mode", "PERMISSIVE").option("timestampFormat", JSON_TIMESTAMP)
    if damaged_col:
        schema = f"{schema}, {damaged_col} string"
        reader = reader.option("columnNameOfCorruptRecord", damaged_col)
    return reader.schema(schema).json(pattern)


def read_category_list(spark: SparkSession, path: str) -> DataFrame:
    """Read an allow-list file, one category per line; blank lines are skipped."""
    return (spark.read.text(path)
            .select(F.col("value").alias("category"))
            .filter(F.length("category") > 0)
            .distinct())


# Every value is quoted and quotes are doubled, so that nothing in a value can end it; blanks are not trimmed.
CSV_FORMAT = {"header": "true", "quote": '"', "escape": '"', "quoteAll": "true", "ignoreLeadingWhiteSpace": "false",
              "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}


def read_raw_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV exports below ``path`` whose fields may hold quotes and line breaks; a file that does not fit fails."""
    return spark.read.schema(schema).options(**CSV_FORMAT).option("multiLine", "true").option("mode", "FAILFAST").option(
        "recursiveFileLookup", "true").csv(path)


def write_jsonl(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write one JSON object per line; null fields are kept as explicit nulls."""
    writer = df.write.mode("overwrite").option("ignoreNullFields", "false").option("timestampFormat", JSON_TIMESTAMP)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def write_csv(df: DataFrame, path: str, folder_per: str | None = None, rows_per_file: int = 1_000_000) -> None:
    """Write CSV that :func:`read_raw_csv` reads back unchanged, but for empty strings, which become null.

    Values may hold line breaks, so a file can only be read by one task; ``rows_per_file`` bounds it.
    With ``folder_per``, each value of that column gets a folder; the column stays in the files.
    """
    writer = df.write
    if folder_per:
        writer = df.withColumn("_folder", F.col(folder_per)).write.partitionBy("_folder")
    writer.mode("overwrite").options(**CSV_FORMAT).option("maxRecordsPerFile", rows_per_file).csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a Parquet table and return it read back from storage."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Materialise ``df`` as Parquet at ``path`` and continue from the stored copy.

    Column order is restored after reading so callers see the same schema.
    """
    cols = df.columns
    return write_parquet(df, path).select(*cols)
