"""The table of all seasons, and what is learned from it."""

import os

import pytest
from slotbreak.operators import drift


def test_shifts_of_equal_disjoint_and_empty_periods(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(1, "a", 1.0, None), (1, None, inf, nan), (3, "a", 1.0, 2.0), (3, None, inf, None), (4, "b", -inf, 2.0), (4, "c", 0.0, 3.0), (4, "c", nan, 3.0), (None, "z", 9.0, 9.0)]
    table = spark.createDataFrame(rows, "year int, kind string, x double, y double")
    found = {(r.year, r.feature): tuple(r)[2:] for r in drift.shifts(table, "year", ["kind"], ["x", "y"]).collect()}
    assert found == {(3, "kind"): (1, 2, 2, 0.0), (3, "x"): (1, 2, 2, 0.0), (3, "y"): (1, 1, 0, None),
                     (4, "kind"): (3, 3, 2, pytest.approx(1.0)), (4, "x"): (3, 2, 2, 1.0), (4, "y"): (3, 3, 1, pytest.approx(2 / 3))}
    assert drift.shifts(table.limit(0), "year", ["kind"], ["x", "y"]).count() == 0
