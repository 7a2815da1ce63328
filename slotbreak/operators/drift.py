"""How far the values of features moved from one period to the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotbreak.ml.order import prefix_sums


def _number(name: str) -> Column:
    """The column as a double, NaN as NULL."""
    return F.nanvl(F.col(name).cast("double"), F.lit(None).cast("double"))


def shifts(rows: DataFrame, period: str, texts: Sequence[str], numbers: Sequence[str]) -> DataFrame:
    """Compare every period with the latest one before it, feature by feature.

    Returns ``period, feature, <period>_before, n, n_before, change``, with one row per feature and period except the
    earliest.  The change of a text column is the share of rows that would need another value to turn one period into the
    other; NULL counts as a value.  That of a number is the largest gap between the two cumulative distributions, without
    NULL and NaN.  It lies between 0 and 1, and is NULL where a period has no values.  Rows without a period are left out.

    Only distinct values with their counts are shuffled, and the cumulative counts are summed over ranges of values, so no
    task holds a whole period.
    """
    rows = rows.where(F.col(period).isNotNull())
    sizes = rows.groupBy(period).agg(*[F.count("*").alias(c) for c in texts], *[F.count(_number(c)).alias(c) for c in numbers])
    by_time = Window.partitionBy("feature").orderBy(period)
    pairs = sizes.unpivot([period], [*texts, *numbers], "feature", "n").withColumns(
        {f"{period}_before": F.lag(period).over(by_time), "n_before": F.lag("n").over(by_time), "_next": F.lead(period).over(by_time)})
    compared = pairs.where(F.col(f"{period}_before").isNotNull()).select(period, "feature", f"{period}_before", "n", "n_before")

    entry = lambda name, text, number: F.struct(F.lit(name).alias("feature"), text.cast("string").alias("text"), number.cast("double").alias("number"))
    values = F.array(*[entry(c, F.col(c), F.lit(None)) for c in texts], *[entry(c, F.lit(None), _number(c)) for c in numbers])
    counts = rows.select(period, F.inline(values)).where(F.col("feature").isin(*texts) | F.col("number").isNotNull()).groupBy(
        period, "feature", "text", "number").agg(F.count("*").alias("now"))
    # Each count belongs to its own period and is the earlier one of the next.
    zero = F.lit(0).cast("long")
    sides = F.array(F.struct(F.col(period), F.col("now"), zero.alias("before")), F.struct(F.col("_next").alias(period), zero.alias("now"), F.col("now").alias("before")))
    both = counts.join(pairs.select(period, "feature", "_next"), [period, "feature"]).select("feature", "text", "number", F.inline(sides)).groupBy(
        period, "feature", "text", "number").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    usable = compared.where("n > 0 AND n_before > 0").select(period, "feature", "n", "n_before")

    gap = lambda now, before: F.abs(now / F.col("n") - before / F.col("n_before"))
    of_texts = both.where(F.col("feature").isin(*texts)).join(usable, [period, "feature"]).groupBy(period, "feature").agg(
        F.least(F.lit(1.0), F.sum(gap(F.col("now"), F.col("before"))) / 2).alias("change"))
    summed = prefix_sums(both.where(F.col("number").isNotNull()), ["number"], ["now", "before"], [period, "feature"])
    of_numbers = summed.join(usable, [period, "feature"]).groupBy(period, "feature").agg(
        F.max(gap(F.col("cum_now") + F.col("now"), F.col("cum_before") + F.col("before"))).alias("change"))
    return compared.join(of_texts.union(of_numbers), [period, "feature"], "left")
