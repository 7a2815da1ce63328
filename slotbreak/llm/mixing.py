"""Mixing sources to target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotbreak.llm.common import WORD, stored, text_of

#: Documents to a range of random keys on average: the prefix sums sort one such range at a time.
RANGE_ROWS = 5_000


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to a table of one row per source (source, source_size).

    Weights go round over the sources by code point, null last. The targets add up to ``share`` of all
    sizes; none is above ``most`` times its source, and what such a source can't take is shared anew by
    weight. All sources fill at a level of target per weight; sorted by the level at which each is full,
    the common level of the rest follows from sums over the full ones.
    """
    everything = Window.orderBy(F.lit(1))
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    full = Window.orderBy("full_at", F.col("source").isNull(), "source")
    before, after = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing)
    levels = (sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
              .withColumn("full_at", F.col("limit") / F.col("weight"))
              .withColumn("total", F.sum("source_size").over(everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) * F.lit(float(share)))
              .withColumn("level", (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after))
              .withColumn("open", F.when(F.col("level") <= F.col("full_at"), F.col("level"))))
    level = F.first("open", ignorenulls=True).over(full.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.withColumn("target", F.least(F.col("limit"), F.coalesce(level, F.lit(float("inf"))) * F.col("weight"))).select("source", "source_size", "target")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                seed: int = 17, size: Column | None = None) -> DataFrame:
    """Return (doc_id, source, size, source_size, target, taken) for every row of ``docs`` (doc_id, source, text).

    Size is the number of words unless another column is given. The documents of a source are put in a
    random order by a hash of id and size; whole epochs are taken while the target allows and the last one
    is cut where the running sum of sizes meets the target, inside a document if need be. The order is cut
    into ranges of the hash, sums of whole ranges are added up first, so no source is sorted in one task.
    Null texts have size 0, a null source is a source of its own, and equal rows share the order by chance.
    """
    count = size if size is not None else F.regexp_count(text_of(docs), F.lit(WORD))
    sized = stored(docs.select("doc_id", "source", count.cast("long").alias("size")), "sizes")
    ranges = max(1, sized.count() // RANGE_ROWS)
    key = F.xxhash64("doc_id", "size", F.lit(seed)).bitwiseAND(F.lit((1 << 62) - 1))
    keyed = sized.withColumn("key", key).withColumn("part", F.floor(F.col("key") / F.lit(2.0 ** 62) * ranges).cast("int"))
    parts = keyed.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, share, most)
    earlier = F.sum("part_size").over(Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = (parts.withColumn("offset", F.coalesce(earlier, F.lit(0))).alias("p")
               .join(targets.alias("t"), F.expr("p.source <=> t.source"))
               .select(F.col("p.source").alias("of"), F.col("part").alias("of_part"), "offset", "source_size", "target"))
    order = Window.partitionBy("source", "part").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    running = keyed.withColumn("within", F.coalesce(F.sum("size").over(order), F.lit(0)))
    joined = running.join(offsets, F.expr("source <=> of AND part = of_part"))
    words = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0)
    rest = words - epochs * F.col("source_size") - F.col("offset") - F.col("within")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return joined.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))
