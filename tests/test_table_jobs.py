"""Per-table, quality and display jobs equal their reference SQL in DuckDB."""

import os

import pytest
from pyspark.sql import functions as F

from slotbreak.operators import quality


def test_plays_cleanup_fails_on_missing_column(spark, sf001):
    from slotbreak.operators.scope import plays_column_cleanup
    from slotbreak.sources.tables import Tables
    plays = Tables(spark, sf001).plays.drop("qbSneak")
    with pytest.raises(ValueError):
        plays_column_cleanup(plays)


def test_clean_and_quarantine_partition_distinct_keys(spark, sf001, tmp_path):
    from slotbreak.sources.tables import Tables
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    out = str(tmp_path / "cleaned")
    quality.write_clean_and_quarantine(Tables(spark, folder).tracking, out)
    clean = quality.read_clean(spark, out)
    quarantine = quality.read_quarantine(spark, out)
    keys = ["gameId", "playId", "nflId", "frameId"]
    n_distinct = Tables(spark, folder).tracking.select(*keys).distinct().count()
    assert clean.count() + quarantine.count() == n_distinct
    assert quarantine.where("reason IS NULL").count() == 0
    assert clean.join(quarantine, keys, "left_semi").count() == 0


def test_rows_without_copies_are_not_exchanged(spark):
    # Made-up rows; the last one occurs twice.
    rows = spark.range(0, 100, 1, 4).selectExpr("id", "if(id = 5, double('nan'), id / 2) AS x", "id DIV 25 AS at")
    twice = rows.union(rows.where("id = 99"))
    for most_sent in (0, 10):
        got = quality.without_copies(twice, most_sent).withColumn("now", F.spark_partition_id()).collect()
        assert sorted(r.id for r in got) == list(range(100))
    assert all(r.now == r["at"] for r in got if r.id < 99)
