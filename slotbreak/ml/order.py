"""Exact ordered statistics without a single-task window.

A window ordered over a whole table, or over a large group, runs in one task.
:func:`prefix_sums` instead range-partitions the rows by the order, so that equal keys
stay in one range, computes running sums inside every range with a window, and adds the
totals of all earlier ranges from a table with one row per range.  The result is exact
and the work stays spread over the cluster; ranks, positions within groups, quantiles
and rank-sum AUCs build on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotbreak.session import checkpoint_root


def prefix_sums(df: DataFrame, order_cols: Sequence[str], value_cols: Sequence[str],
                group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over all rows before this one in the order.

    The order is ``group_cols + order_cols`` and must be total (ties make "before"
    arbitrary, but never split equal keys across partitions).  With ``group_cols`` the
    sums restart in every group.  Values are summed as doubles.
    """
    checkpoint_root(df.sparkSession)
    keys = list(group_cols) + list(order_cols)
    # The checkpoint keeps the ranges as they were dealt, whatever is read from them later.
    ranged = df.repartitionByRange(*keys).withColumn("_pid", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("_pid").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    values = {c: F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)) for c in value_cols}
    totals = ranged.groupBy("_pid").agg(*[F.sum(v).alias(f"_tot_{c}") for c, v in values.items()])
    offsets = totals.select("_pid", *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0.0)).alias(f"_off_{c}")
                                      for c in value_cols])
    out = ranged.join(offsets, "_pid").withColumns(
        {f"cum_{c}": F.col(f"_off_{c}") + F.coalesce(F.sum(v).over(within), F.lit(0.0)) for c, v in values.items()})
    if group_cols:
        starts = out.groupBy(*[F.col(g).alias(f"_of_{g}") for g in group_cols]).agg(
            *[F.min(f"cum_{c}").alias(f"_start_{c}") for c in value_cols])
        same = [F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in group_cols]
        out = out.join(starts, same).withColumns(
            {f"cum_{c}": F.col(f"cum_{c}") - F.col(f"_start_{c}") for c in value_cols})
    return out.select(*df.columns, *[f"cum_{c}" for c in value_cols])


def positions(df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str] = (),
              name: str = "position") -> DataFrame:
    """1-based position of each row in the order, restarting per group (a distributed row_number)."""
    one = df.withColumn("_one", F.lit(1))
    out = prefix_sums(one, order_cols, ["_one"], group_cols)
    return out.withColumn(name, (F.col("cum__one") + 1).cast("bigint")).drop("_one", "cum__one")


def seeded_hash(seed, *cols) -> F.Column:
    """A 60-bit number from the MD5 of the seed and the given columns: uniform, reproducible."""
    text = F.concat_ws("|", F.lit(str(seed)), *[F.coalesce(F.col(c).cast("string"), F.lit("NA")) for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def row_fingerprint(df: DataFrame) -> F.Column:
    """A hash of all columns, used to break ties between rows with equal keys."""
    return F.xxhash64(*[F.col(c) for c in df.columns])


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float]) -> list[float | None]:
    """Type-7 quantiles (linear interpolation between order statistics) of a column.

    Rows are first reduced to one row per distinct value with its count, so a value
    shared by many rows is one row; running counts over the value order then give the
    ranks each distinct value covers, and only the few values covering the needed
    ranks (two per probability) reach the driver.  NULL and NaN values are ignored;
    no values give NULLs.
    """
    vals = df.select(F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    counts = vals.groupBy("_v").agg(F.count("*").cast("double").alias("_n"))
    n = counts.agg(F.sum("_n")).first()[0]
    if not n:
        return [None for _ in probs]
    n = int(n)
    wanted = {}
    for p in probs:
        h = (n - 1) * p + 1
        lo = int(h // 1)
        wanted[p] = (lo, min(lo + 1, n), h - lo)
    ranks = sorted({r for lo, hi, _ in wanted.values() for r in (lo, hi)})
    ps = prefix_sums(counts, ["_v"], ["_n"])
    covers = None
    for r in ranks:
        c = (F.col("cum__n") < F.lit(float(r))) & (F.lit(float(r)) <= F.col("cum__n") + F.col("_n"))
        covers = c if covers is None else covers | c
    picked_rows = ps.where(covers).select("_v", "cum__n", "_n").collect()

    def at(rank: int) -> float:
        for row in picked_rows:
            if row["cum__n"] < rank <= row["cum__n"] + row["_n"]:
                return float(row["_v"])
        raise ValueError(f"rank {rank} not found")

    return [at(lo) + frac * (at(hi) - at(lo)) for lo, hi, frac in wanted.values()]
