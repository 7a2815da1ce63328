"""Reproducible resampling: stratified hold-out splits and repeated folds.

Rows are ordered within their stratum by an MD5 hash of the seed and the row key
(ties broken by a hash of the whole row), so the same seed and rows give the same
assignment whatever the row order or partitioning.  Positions come from
:func:`slotbreak.ml.order.positions`, which needs no single-task window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotbreak.ml.order import exact_quantiles, positions, row_fingerprint, seeded_hash

DEFAULT_SEED = 11042004
KEY = ["gameId", "playId", "nflId"]


def stratified_split(df: DataFrame, strata: str, prop: float = 0.8, seed: int = DEFAULT_SEED,
                     key: Sequence[str] = KEY) -> DataFrame:
    """Add ``split``: within each stratum of n rows exactly floor(prop * n) rows are 'train'."""
    keyed = df.withColumns({"_h": seeded_hash(seed, *key), "_tie": row_fingerprint(df)})
    ranked = positions(keyed, ["_h", "_tie"], group_cols=[strata], name="_pos")
    sizes = keyed.groupBy(strata).agg(F.count("*").alias("_n"))
    out = ranked.join(sizes, [strata], "inner")
    split = F.when(F.col("_pos") <= F.floor(F.col("_n") * F.lit(prop)), "train").otherwise("test")
    return out.withColumn("split", split).drop("_h", "_tie", "_pos", "_n")


def quartile_strata(df: DataFrame, value: str) -> tuple[DataFrame, list]:
    """Add ``stratum`` 1-4 by the type-7 quartiles of ``value``; a row on a cut goes to the lower group."""
    cuts = exact_quantiles(df, value, [0.25, 0.5, 0.75])
    v = F.col(value)
    stratum = F.lit(1)
    for c in cuts:
        stratum = stratum + F.when(v > F.lit(c), 1).otherwise(0) if c is not None else stratum
    return df.withColumn("stratum", stratum.cast("int")), cuts


def repeated_folds(df: DataFrame, folds: int = 5, repeats: int = 3, seed: int = DEFAULT_SEED,
                   key: Sequence[str] = KEY, spread: str | None = None) -> DataFrame:
    """One row per input row and repeat with ``fold`` 1..folds; fold sizes differ by at most one.

    Rows are ordered by a hash of (seed, repeat, key) and dealt round-robin into folds.  With
    ``spread`` they are ordered by that column first, so that each fold gets its share of every value.
    The repeats are stacked with a union, so each row is copied ``repeats`` times only.
    """
    base = df.withColumn("_tie", row_fingerprint(df))
    stacked = None
    for r in range(1, repeats + 1):
        part = base.withColumns({"repeat": F.lit(r), "_h": seeded_hash(f"{seed}:{r}", *key)})
        stacked = part if stacked is None else stacked.unionByName(part)
    ranked = positions(stacked, [*([spread] if spread else []), "_h", "_tie"], group_cols=["repeat"], name="_pos")
    return ranked.withColumn("fold", (((F.col("_pos") - 1) % folds) + 1).cast("int")).drop("_h", "_tie", "_pos")


def hash_split(df: DataFrame, key: Sequence[str], prop: float = 0.8, seed: int = DEFAULT_SEED) -> DataFrame:
    """Approximate split by a hash of (seed, key) only: no sort, no shuffle, same for every row of a key."""
    u = F.pmod(F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in key]), F.lit(1_000_000))
    return df.withColumn("split", F.when(u < F.lit(int(prop * 1_000_000)), "train").otherwise("test"))
