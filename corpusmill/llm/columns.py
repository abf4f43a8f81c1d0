"""Column expressions shared by the corpus operators.

All of them run in the JVM.  ``let`` binds an intermediate array once, because an
expression that a lambda uses several times would otherwise be worked out anew for
every element.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.session import work_dir
from corpusmill.sources.tables import read_table

BLANKS = r"[\x20\x09-\x0D]+"
NON_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ROW_KEY = ["_k1", "_k2"]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def blank_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def lower_ascii(text: Column) -> Column:
    """Lower-cases A to Z and leaves every other letter as it is."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def plain_words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters; none for null."""
    return F.array_remove(F.split(lower_ascii(text), NON_WORD), "")


def count_blank_words(text: Column) -> Column:
    return F.size(blank_words(text)).cast("long")


def with_row_key(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Adds a 128-bit key of id and text that is never null, so rows with a null or repeated id still join."""
    return df.withColumns({"_k1": F.xxhash64(F.lit(1), F.col(id_col), F.col(text_col)),
                           "_k2": F.xxhash64(F.lit(2), F.col(text_col), F.col(id_col))})


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes an intermediate table to the shared work folder and reads it back.

    Later steps then start from files that survive a lost executor, and the planner
    knows the table's real size when it chooses between broadcast and shuffle.
    """
    spark: SparkSession = df.sparkSession
    path = work_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
