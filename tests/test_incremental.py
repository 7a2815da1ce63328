"""Merging re-delivered plays into a stored table, on made-up feature rows."""

from slotbreak.plans import incremental

COLUMNS = "gameId long, playId long, nflId long, week int"


def test_moved_and_emptied_plays(spark, tmp_path):
    table = str(tmp_path / "table")
    incremental.write_weeks(spark.createDataFrame([(1, 1, 10, 4), (2, 1, 10, 5), (2, 2, 10, 5), (3, 1, 10, 6)], COLUMNS), table)
    # Game 1 moves to week 5, play 2 of game 2 has no slot receiver any more, game 4 is new.
    delivery = spark.createDataFrame([(1, 1, 10, 5), (4, 1, 10, 7)], COLUMNS)
    plays = spark.createDataFrame([(1, 1), (2, 2), (4, 1)], "gameId long, playId long")
    for _ in range(2):
        incremental.merge_delivery(spark, table, delivery, plays)
        got = sorted(map(tuple, spark.read.parquet(f"{table}/data").select("gameId", "playId", "nflId", "week").collect()))
        assert got == [(1, 1, 10, 5), (2, 1, 10, 5), (3, 1, 10, 6), (4, 1, 10, 7)]


def test_merge_into_an_empty_table(spark, tmp_path):
    table = str(tmp_path / "table")
    rows = spark.createDataFrame([(1, 1, 10, 4)], COLUMNS)
    incremental.write_weeks(rows.limit(0), table)
    incremental.merge_delivery(spark, table, rows)
    assert spark.read.parquet(f"{table}/data").count() == 1
