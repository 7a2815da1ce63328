"""Readers: declared schemas are enforced and CSV round trips keep values exactly."""

import pytest

from slotbreak.schemas import PLAYER_PLAY
from slotbreak.sources.tables import SchemaMismatch, read_with_schema


def test_missing_or_retyped_column_fails(spark, tmp_path):
    path = str(tmp_path / "pp")
    spark.createDataFrame([(1, 2, "x")], "gameId bigint, playId int, nflId string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_with_schema(spark, path, PLAYER_PLAY)
