"""Exact, seeded, partition-independent selection of a quota of rows per group.

Stratified splits, down-sampling and per-label caps all need "exactly q rows of
group g, drawn at random but repeatably".  A window per group would send a whole
class to one task, so the rank is computed in pieces:

1. identical rows are collapsed to one row with a multiplicity (a hot group of
   copies becomes a single row before any shuffle);
2. each row gets a seeded 64-bit hash, and its top bits name one of
   ``2**bucket_bits`` ordered buckets;
3. per (group, bucket) row counts form a small table whose running sums give
   each bucket's offset within its group;
4. inside each (group, bucket) a running sum of multiplicities in hash order
   gives each row its exact rank; the first ``q`` rank positions are picked.

The choice depends only on the row values and the seed, never on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNIT = float(2 ** 53)


def seeded_fraction(seed: int | Column, *cols: str | Column) -> Column:
    """A repeatable draw in [0, 1) from the row values and a seed."""
    seed_col = seed if isinstance(seed, Column) else F.lit(int(seed))
    h = F.xxhash64(seed_col, *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(_UNIT)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating nulls as equal; the right side's key columns are dropped."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def pick_quota(df: DataFrame, group_cols: list[str], quota_col: str, seed: int | Column,
               key_cols: list[str] | None = None, bucket_bits: int = 10) -> DataFrame:
    """Mark exactly ``min(quota, group size)`` rows per group as ``picked``.

    ``df`` holds the rows plus an integer column ``quota_col`` that is constant
    within each group.  ``key_cols`` (default: all other columns) feed the seeded
    hash and order ties.  Rows that are identical in every column are
    interchangeable, so only how many of them are picked matters.  Returns the
    input rows (repeats kept) with a boolean ``picked`` column.
    """
    cols = df.columns
    key_cols = key_cols or [c for c in cols if c not in (quota_col,)]
    seed_col = seed if isinstance(seed, Column) else F.lit(int(seed))
    collapsed = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    hashed = (collapsed
              .withColumn("_h", F.xxhash64(seed_col, *[F.col(c) for c in key_cols]))
              .withColumn("_b", F.shiftright(F.col("_h"), 64 - bucket_bits)))
    bucket_sizes = hashed.groupBy(*group_cols, "_b").agg(F.sum("_m").alias("_bm"))
    offsets = bucket_sizes.withColumn(
        "_off", F.sum("_bm").over(Window.partitionBy(*group_cols).orderBy("_b")) - F.col("_bm")
    ).drop("_bm")
    ranked = _null_safe_join(hashed, offsets, [*group_cols, "_b"])
    within = Window.partitionBy(*group_cols, "_b").orderBy("_h", *key_cols).rowsBetween(
        Window.unboundedPreceding, -1)
    start = F.col("_off") + F.coalesce(F.sum("_m").over(within), F.lit(0))
    quota = F.coalesce(F.col(quota_col).cast("long"), F.lit(0))
    take = F.greatest(F.lit(0), F.least(F.col("_m"), quota - start))
    expanded = (ranked.withColumn("_take", take)
                .withColumn("_k", F.explode(F.sequence(F.lit(1), F.col("_m").cast("int")))))
    return expanded.select(*cols, (F.col("_k") <= F.col("_take")).alias("picked"))
