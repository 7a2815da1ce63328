"""Parquet table access with declared schemas.

``read_table`` checks the file's own schema against the declared one before reading:
a declared column that is absent or stored with another type is an error (Spark
would otherwise fill an absent column with NULL).  Reading then uses the declared
schema, so column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotbreak.schemas import SCHEMAS, TRACKING_MEASURES


class SchemaMismatch(ValueError):
    """A source lacks a declared column or stores it with another type."""


def check_schema(actual: T.StructType, declared: T.StructType, source: str) -> None:
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
        elif found[f.name] != f.dataType:
            problems.append(f"column {f.name} is {found[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{source}: " + "; ".join(problems))


def read_with_schema(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema`` after checking the stored types."""
    check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` (``<folder>/<name>.parquet``) with its declared schema."""
    return read_with_schema(spark, os.path.join(folder, f"{name}.parquet"), SCHEMAS[name])


def nan_to_null(df: DataFrame, columns=None) -> DataFrame:
    """Turn NaN into NULL in the given (default: all double) columns."""
    cols = columns if columns is not None else [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in cols})


@dataclass
class Tables:
    """Lazy handles on the source tables of one data folder.

    ``tracking`` is the raw table; ``tracking_clean_measures`` is the same table with
    NaN measures turned into NULL, which is what the movement analysis uses.
    """

    spark: SparkSession
    folder: str
    _cache: dict = field(default_factory=dict)

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    @property
    def tracking(self) -> DataFrame:
        return self.get("tracking")

    @property
    def tracking_measures(self) -> DataFrame:
        return nan_to_null(self.tracking, TRACKING_MEASURES)

    @property
    def plays(self) -> DataFrame:
        return self.get("plays")

    @property
    def player_play(self) -> DataFrame:
        return self.get("player_play")

    @property
    def charting(self) -> DataFrame:
        return self.get("charting")

    @property
    def pbp(self) -> DataFrame:
        return self.get("pbp")

    @property
    def games(self) -> DataFrame:
        return self.get("games")

    @property
    def players(self) -> DataFrame:
        return self.get("players")
