"""Treatment (dummy) coding of nominal features.

A NULL becomes the level 'unknown'.  The levels of a column are its distinct values
plus 'unknown', sorted by code point; the first is the reference level and gets no
dummy.  Levels are few (team codes, formations, alignments), so the level table is
small; it is broadcast after its size has been checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


UNKNOWN = "unknown"


def with_unknown(df: DataFrame, nominal: Sequence[str]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(UNKNOWN)) for c in nominal})


def level_table(df: DataFrame, nominal: Sequence[str]) -> DataFrame:
    """(column, level, is_reference) for every nominal column."""
    filled = with_unknown(df.select(*nominal), nominal)
    seen = filled.unpivot([], list(nominal), "column", "level").distinct()
    extra = seen.select("column").distinct().withColumn("level", F.lit(UNKNOWN))
    levels = seen.unionByName(extra).distinct()
    first = levels.groupBy("column").agg(F.min("level").alias("_ref"))
    return (levels.join(first, "column")
            .withColumn("is_reference", F.col("level") == F.col("_ref")).drop("_ref"))


def nominal_dummies_long(df: DataFrame, key: Sequence[str], nominal: Sequence[str]) -> DataFrame:
    """One row per input row and non-reference level: dummy = column + '_' + level, value 0/1."""
    levels = level_table(df, nominal).where(~F.col("is_reference")).select("column", "level")
    cells = with_unknown(df.select(*key, *nominal), nominal).unpivot(list(key), list(nominal), "column", "value")
    joined = cells.join(levels, "column")
    return joined.select(*key, F.concat(F.col("column"), F.lit("_"), F.col("level")).alias("dummy"),
                         (F.col("value") == F.col("level")).cast("int").alias("value"))


def dummy_levels(train: DataFrame, nominal: Sequence[str]) -> dict[str, list[str]]:
    """Non-reference levels per column, learned from the training rows (a small list per column)."""
    rows = level_table(train, nominal).where(~F.col("is_reference")).collect()
    out: dict[str, list[str]] = {c: [] for c in nominal}
    for r in rows:
        out[r["column"]].append(r["level"])
    return {c: sorted(v) for c, v in out.items()}


def dummy_columns(levels: dict[str, list[str]]) -> list[tuple[str, F.Column]]:
    """(name, expression) of every dummy for the given levels; unseen values code as the reference."""
    cols = []
    for c, lv in levels.items():
        filled = F.coalesce(F.col(c), F.lit(UNKNOWN))
        for level in lv:
            cols.append((f"{c}_{level}", (filled == F.lit(level)).cast("double")))
    return cols
