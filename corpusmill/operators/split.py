"""Train/dev splits: stratified by one key, and iterative multi-label stratification.

Split sizes follow from counts per stratum or label set, which stay tables; the driver only sees
totals per label.  The rows are drawn on the executors with
:func:`corpusmill.operators.sampling.pick_quota`, so exact sizes hold under any partitioning and no
class is ever gathered into one task.
"""

from __future__ import annotations

import math
import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.operators.sampling import pick_quota
from corpusmill.session import work_dir
from corpusmill.sources.files import write_parquet

KEY_SEP = "\u0001"
BUCKETS = 1024


def _ratio(value: float | str) -> Fraction:
    return Fraction(Decimal(str(value)))


def global_rank(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name``, the row's place from 1 on in the whole table's ``order``, which must have no ties.

    The table is cut into ranges that are ranked apart; each starts after all rows of the ranges before it.
    """
    ranges = write_parquet(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()),
                           work_dir(df.sparkSession, "ranges"))
    before = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_before", F.sum("_n").over(Window.orderBy("_range")) - F.col("_n"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranges.withColumn("_within", within).join(before, "_range").select(
        *df.columns, (F.col("_before") + F.col("_within")).alias(name))


def largest_remainder_quotas(sizes: DataFrame, key: str, ratio: float | str) -> DataFrame:
    """Dev places ``_quota`` per stratum of ``sizes(key, size)``: ``ceil(r n)`` in all, ``floor(r s)`` each first.

    The remaining places go one each to the strata with the largest fractional
    part of ``r s``; ties go to the larger stratum, then the smaller key, null last.
    """
    r = _ratio(ratio)
    # In whole numbers: r s = top s / bottom.
    share = F.col("size") * r.numerator
    sizes = sizes.withColumns({"_floor": F.floor(share / r.denominator).cast("long"), "_rest": share % r.denominator})
    n, given = sizes.agg(F.sum("size"), F.sum("_floor")).first()
    left = math.ceil(r * (n or 0)) - (given or 0)
    ranked = global_rank(sizes, [F.col("_rest").desc(), F.col("size").desc(), F.col(key).asc_nulls_last()], "_rank")
    return ranked.select(key, (F.col("_floor") + (F.col("_rank") <= left).cast("long")).alias("_quota"))


def stratified_split(df: DataFrame, stratum_col: str, dev_ratio: float | str = 0.3, seed: int = 42,
                     key_cols: list[str] | None = None) -> DataFrame:
    """Add ``split`` ('train' or 'dev'): exactly the largest-remainder quota per stratum goes to dev.

    ``df`` must hold only orderable columns (no maps); add map columns afterwards.
    """
    sizes = df.groupBy(F.col(stratum_col).alias("_stratum")).agg(F.count(F.lit(1)).alias("size"))
    quotas = largest_remainder_quotas(sizes, "_stratum", dev_ratio)
    with_quota = df.join(quotas, df[stratum_col].eqNullSafe(quotas["_stratum"])).drop("_stratum")
    picked = pick_quota(with_quota, [stratum_col], "_quota", seed, key_cols=key_cols)
    return picked.select(*df.columns, F.when(F.col("picked"), "dev").otherwise("train").alias("split"))


def _allocate_two(c: int, label_demand: list[float], total_demand: list[float], rng: random.Random) -> list[int]:
    """How many of ``c`` rows each of two folds receives when rows go one by one
    to the fold with the most remaining label demand, ties by total demand, then
    at random, each row lowering the receiving fold's demands by one.
    """
    counts = [0, 0]
    ld = list(label_demand)
    td = list(total_demand)
    d = ld[0] - ld[1]
    if c and d != 0:
        big = 0 if d > 0 else 1
        run = min(c, math.ceil(abs(d)))
        counts[big] += run
        c -= run
        ld[big] -= run
        td[big] -= run
        d = ld[0] - ld[1]
    if not c:
        return counts
    if d != 0:
        first = 0 if d > 0 else 1
    else:
        t = td[0] - td[1]
        if t != 0:
            first = 0 if t > 0 else 1
        else:
            counts[0] += c // 2
            counts[1] += c // 2
            if c % 2:
                counts[rng.randrange(2)] += 1
            return counts
    counts[first] += (c + 1) // 2
    counts[1 - first] += c // 2
    return counts


def _shares(sets: DataFrame) -> DataFrame:
    """Divide each turn's places of the second fold over its label sets, in proportion to their rows.

    ``sets`` holds (labels, n, turn, turn_rows, places); ``places`` has one number per repeat.  In a fixed
    order of the sets, each gets what the running total of rows, scaled to the places, gains with it, so the
    shares add up exactly.
    """
    order = F.xxhash64("labels")
    sets = sets.withColumn("_b", F.pmod(order, F.lit(BUCKETS)))
    buckets = sets.groupBy("turn", "_b").agg(F.sum("n").alias("_n")).select(
        "turn", "_b", (F.sum("_n").over(Window.partitionBy("turn").orderBy("_b")) - F.col("_n")).alias("_before"))
    within = F.sum("n").over(Window.partitionBy("turn", "_b").orderBy(order, "labels")) - F.col("n")
    placed = sets.withColumn("_within", within).join(buckets, ["turn", "_b"])
    start = F.col("_before") + F.col("_within")
    # Decimals, since rows times places may exceed 64 bits.
    scaled = lambda rows, places: F.call_function(
        "div", rows.cast("decimal(19,0)") * places.cast("decimal(19,0)"), F.col("turn_rows").cast("decimal(19,0)"))
    return placed.select("labels", "n", F.transform("places", lambda p: scaled(start + F.col("n"), p) - scaled(start, p)).alias("share"))


def iterative_allocation(sets: DataFrame, ratios: dict[str, float], seeds: list[int]) -> DataFrame:
    """Rows of the second fold for every label set of ``sets(labels, n)``: ``(labels, n, share)``, one share per seed.

    Repeatedly takes the label with the fewest unassigned rows (ties: label
    ascending) and gives its rows to the fold with the most remaining demand for
    it (ties by total demand, then at random).  Unlabelled rows go last, by total
    demand.  Each label's turn is one aggregation over the stored sets, which tells the
    driver how many rows of every label it assigned.
    """
    if len(ratios) != 2:
        raise ValueError("iterative stratification takes exactly two named folds")
    spark, r = sets.sparkSession, [float(x) for x in ratios.values()]
    totals = sets.select("n", F.explode_outer("labels").alias("label")).groupBy("label").agg(F.sum("n")).collect()
    unassigned = {label: n for label, n in totals}
    unlabelled = unassigned.pop(None, 0)
    n = sets.agg(F.sum("n")).first()[0] or 0
    draws = [random.Random(seed) for seed in seeds]
    total_demand = [[x * n for x in r] for _ in seeds]
    label_demand = [{label: [x * c for x in r] for label, c in unassigned.items()} for _ in seeds]

    turns, done = [], []
    while unassigned:
        label = min(unassigned, key=lambda x: (unassigned[x], x))
        rows = unassigned[label]
        places = [_allocate_two(rows, demand[label], total, draw)[1]
                  for demand, total, draw in zip(label_demand, total_demand, draws)]
        turns.append((label, len(turns), rows, places))
        if rows and len(unassigned) > 1:
            own = sets.filter(F.array_contains("labels", label))
            if done:
                own = own.filter(~F.arrays_overlap("labels", F.lit(done)))
            shares = _shares(own.select("labels", "n", F.lit(0).alias("turn"), F.lit(rows).alias("turn_rows"), F.lit(places).alias("places")))
            assigned = shares.select("n", "share", F.explode("labels").alias("label")).groupBy("label").agg(
                F.sum("n"), *(F.sum(F.col("share")[i]) for i in range(len(seeds)))).collect()
            for other, count, *second in assigned:
                unassigned[other] -= count
                for demand, k in zip(label_demand, second):
                    demand[other][0] -= count - k
                    demand[other][1] -= k
        for total, k in zip(total_demand, places):
            total[0] -= rows - k
            total[1] -= k
        del unassigned[label]
        done.append(label)
    turns.append((None, len(turns), unlabelled, [_allocate_two(unlabelled, total, [0.0, 0.0], draw)[1]
                                                 for total, draw in zip(total_demand, draws)]))

    plan = spark.createDataFrame(turns, "label string, turn int, turn_rows long, places array<long>")
    # A set is assigned in the turn of whichever of its labels came first.
    first = (sets.select("labels", "n", F.explode_outer("labels").alias("_l")).join(plan, F.col("_l").eqNullSafe(F.col("label")))
             .groupBy("labels", "n").agg(F.min(F.struct("turn", "turn_rows", "places")).alias("t")))
    return _shares(first.select("labels", "n", "t.*"))


def iterative_split(df: DataFrame, labels_col: str = "labels", ratios: dict[str, float] | None = None,
                    seed: int = 42, repeats: int | None = None) -> DataFrame:
    """Add ``split`` by iterative multi-label stratification.

    With ``repeats`` set, the split is drawn that many times with fresh tie-breaks
    and row orders, and a ``split_no`` column (0-based) is added in front.
    """
    ratios = ratios or {"train": 0.7, "dev": 0.3}
    first, second = ratios
    keyed = df.withColumn("_set", F.array_sort(F.array_distinct(F.col(labels_col))))
    sets = write_parquet(keyed.groupBy(F.col("_set").alias("labels")).agg(F.count(F.lit(1)).alias("n")),
                         work_dir(df.sparkSession, "label-sets"))
    shares = iterative_allocation(sets, ratios, [seed * 1_000_003 + i for i in range(repeats or 1)])
    quotas = write_parquet(shares.select(F.col("labels").alias("_set"), F.posexplode("share").alias("split_no", "_quota")),
                           work_dir(df.sparkSession, "label-set-quotas"))
    joined = keyed.join(quotas, "_set")
    key_cols = [c for c in joined.columns if c != "_quota"]
    picked = pick_quota(joined, ["split_no", "_set"], "_quota", F.lit(seed) + F.col("split_no"), key_cols=key_cols)
    out_cols = (["split_no"] if repeats is not None else []) + list(df.columns)
    return picked.select(*out_cols, F.when(F.col("picked"), second).otherwise(first).alias("split"))
