"""Merkle trees over a table: one digest for all rows, and for each row a proof that it belongs to it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotbreak.llm.common import stored

#: Nodes that are hashed together, as a power of two, and levels that are nested in one row.
FANOUT_BITS, LEVELS = 3, 3
BLOCK_BITS = FANOUT_BITS * LEVELS
STEPS = "array<struct<before:string,after:string>>"


def row_digest(columns: Sequence[Column]) -> Column:
    """Lower-case hex SHA-256 of the values, each with its length in bytes in front; null is ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def proof_digest(path: Column) -> Column:
    """One digest for all the siblings that a proof consists of."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded(digest: Column, path: Column) -> Column:
    """The root that follows from a row's digest and its proof; it is the true one only if the row is unchanged."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _ranked(rows: DataFrame) -> DataFrame:
    """Add ``rank`` by ``item``, counted from 0 in each ``tree``, and ``n``, the rows of the tree.

    The rows are sorted in ranges, so that a tree with most of the rows is spread over many tasks.
    """
    ranged = stored(stored(rows, "nodes").repartitionByRange("tree", "item", "hash").sortWithinPartitions("tree", "item", "hash")
                    .withColumn("place", F.monotonically_increasing_id()), "ranges").withColumn("part", F.shiftright("place", 33))
    by_tree = Window.partitionBy("tree")  # a row per range
    runs = ranged.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("size")).select(
        "tree", "part", "first", F.sum("size").over(by_tree).alias("n"), (F.sum("size").over(by_tree.orderBy("part")) - F.col("size")).alias("offset"))
    return ranged.join(stored(runs, "runs"), ["tree", "part"]).withColumn("rank", F.col("offset") + F.col("place") - F.col("first"))


def _combined(level: int) -> Column:
    """Whether a tree of ``n`` nodes still has several after ``level`` levels."""
    return F.col("n") > F.lit(1 << FANOUT_BITS * level)


def _rolled_up(nodes: DataFrame) -> DataFrame:
    """One row per block of nodes (tree, n, rank, hash, item) with its digest and, nested by level, all nodes below it.

    The digits of the rank name the path from the block to the node; they are grouped away from the last to
    the first.
    """
    digits = [F.shiftright("rank", FANOUT_BITS * k).bitwiseAND((1 << FANOUT_BITS) - 1).cast("int").alias(f"digit{k}") for k in range(LEVELS)]
    rows = nodes.select("tree", "n", F.shiftright("rank", BLOCK_BITS).alias("block"), *digits, "hash", F.col("item").alias("inner")).repartition("tree", "block")
    for k in range(LEVELS):
        children = F.sort_array(F.collect_list(F.struct(f"digit{k}", "hash", "inner")))
        rows = rows.groupBy("tree", "n", "block", *[f"digit{i}" for i in range(k + 1, LEVELS)]).agg(children.alias("inner")).withColumn(
            "hash", F.when(_combined(k), F.sha2(F.array_join("inner.hash", ""), 256)).otherwise(F.col("inner")[0]["hash"]))
    return rows


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """Stored blocks of ranked nodes, then the blocks of these blocks, up to one block for each tree."""
    most, levels = nodes.agg(F.max("n")).first()[0] or 0, []
    while True:
        levels.append(stored(_rolled_up(nodes), "blocks"))
        if most <= 1 << BLOCK_BITS:
            return levels
        most = -(-most >> BLOCK_BITS)
        nodes = levels[-1].select("tree", F.ceil(F.col("n") / (1 << BLOCK_BITS)).alias("n"), F.col("block").alias("rank"), "hash", F.struct("block").alias("item"))


def _unrolled(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The nodes as ``inner`` with their ``path``, from ``tops`` (tree, block, path and what all nodes of a tree get)."""
    given = [c for c in tops.columns if c not in ("tree", "block", "path")]
    rows = tops.withColumn("inner", F.struct("block"))
    for blocks in reversed(levels):
        above = stored(rows.select("tree", "inner.block", *given, "path"), "paths")
        rows = blocks.select("tree", "n", "block", "inner").join(above, ["tree", "block"])
        for k in reversed(range(LEVELS)):
            joined = lambda start, length: F.array_join(F.slice("inner.hash", start, length), "")
            nodes = F.transform("inner", lambda x, i: F.struct(x["inner"].alias("inner"), F.struct(
                joined(F.lit(1), i).alias("before"), joined(i + 2, F.lit(1 << FANOUT_BITS)).alias("after")).alias("step")))
            path = F.when(_combined(k), F.concat(F.array("node.step"), "path")).otherwise(F.col("path")).alias("path")
            rows = rows.select("tree", "n", *given, "path", F.explode(nodes).alias("node")).select("tree", "n", *given, path, "node.inner")
    return rows


def proofs(rows: DataFrame, group: str, order: str, digest: str) -> DataFrame:
    """Return the columns of ``rows`` with ``subroot``, ``root`` and ``path``, the proof of each row.

    ``digest`` holds the digests of the rows. Those of one ``group`` (text), in ascending ``order``, make up a
    tree: every 8 consecutive nodes are hashed into one until one is left, its ``subroot``. The subroots, in
    ascending order of their groups, make up the tree of the ``root`` in the same way. ``path`` has the digests of a
    row's siblings ``before`` and ``after`` it, level by level up to the root.

    Trees are built in blocks of 512 nodes, nested by the digits of their ranks, so that the proofs within a
    block come from its own row. Only the short paths above the blocks are joined to them.

    A null group is one of its own and comes first, and so does a null order; rows of equal order go by
    their other columns. Repeated rows are nodes of their own. An empty table has no root.
    """
    tree, others = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("")), [c for c in rows.columns if c != order]
    levels = _levels(_ranked(rows.select(tree.alias("tree"), F.struct(order, *others).alias("item"), F.col(digest).alias("hash"))))
    start = [F.lit(0).cast("long").alias("block"), F.array().cast(STEPS).alias("path")]
    upper = _levels(_ranked(levels[-1].select(F.lit("").alias("tree"), F.struct(F.col("tree").alias("group"), F.col("hash").alias("subroot")).alias("item"), "hash")))
    tops = _unrolled(upper, upper[-1].select("tree", *start, F.col("hash").alias("root"))).select(F.col("inner.group").alias("tree"), start[0], "inner.subroot", "root", "path")
    return _unrolled(levels, tops).select(*[F.col("inner")[c].alias(c) for c in rows.columns], "subroot", "root", "path")
