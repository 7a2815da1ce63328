"""Column helpers: three-valued logic, first-match replacement, formatting, field geometry."""

import math

import pytest
from pyspark.sql import functions as F

from slotbreak.functions import field
from slotbreak.functions.semantics import (any_known, drop_prefix, drop_strict, format_sig3, glue_text, ifelse,
                                           join_null_safe, least_strict, max_or_neg_inf, replace_first_literal)


def test_ifelse_keeps_unknown(spark):
    df = spark.createDataFrame([(1,), (5,), (None,)], "v int")
    got = [r[0] for r in df.select(ifelse(F.col("v") > 2, "big", "small")).collect()]
    assert got == ["small", "big", None]


def test_any_known_and_least_strict(spark):
    df = spark.createDataFrame([("a", True), ("a", None), ("b", False), ("b", None), ("c", False)],
                               "g string, p boolean")
    got = dict(df.groupBy("g").agg(any_known(F.col("p")).alias("r")).collect())
    assert got == {"a": True, "b": None, "c": False}
    pairs = spark.createDataFrame([(1.0, 2.0), (None, 2.0), (3.0, None)], "a double, b double")
    assert [r[0] for r in pairs.select(least_strict(F.col("a"), F.col("b"))).collect()] == [1.0, None, None]


def test_max_or_neg_inf(spark):
    df = spark.createDataFrame([("a", None), ("b", 2.0)], "g string, x double")
    got = dict(df.groupBy("g").agg(max_or_neg_inf(F.col("x"))).collect())
    assert got["a"] == float("-inf") and got["b"] == 2.0


def test_replace_first_only(spark):
    df = spark.createDataFrame([("a). b). c",), ("no match",), ("(x).",), (None,)], "t string")
    got = [r[0] for r in df.select(replace_first_literal(F.col("t"), ").", ")")).collect()]
    assert got == ["a) b). c", "no match", "(x)", None]


def test_glue_and_sig3(spark):
    df = spark.createDataFrame([(1234.5678,), (0.000123456,), (-2.0,), (None,)], "v double")
    got = [r[0] for r in df.select(format_sig3(F.col("v"))).collect()]
    assert got == ["%.3g" % 1234.5678, "%.3g" % 0.000123456, "-2", None]
    assert [r[0] for r in df.select(glue_text(F.col("v"))).collect()][-1] == "NA"


def test_drop_helpers(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, PFF_runConceptPrimary int, pff_runconcept2 int")
    assert drop_prefix(df, "pff_runConcept").columns == ["a"]
    with pytest.raises(ValueError):
        drop_strict(df, ["a", "missing"])


def test_join_null_safe_matches_null_keys(spark):
    left = spark.createDataFrame([(1, None, "ball"), (1, 7, "p")], "g int, n int, who string")
    right = spark.createDataFrame([(1, None, "R0"), (1, 7, "R7")], "g int, n int, role string")
    got = sorted((r.who, r.role) for r in join_null_safe(left, right, ["g", "n"]).collect())
    assert got == [("ball", "R0"), ("p", "R7")]


def test_normalised_coordinates_round_trip(spark):
    # Made-up positions for both directions, one without a direction.
    rows = [(10.0, 20.0, 350.0, "left"), (100.0, 3.0, 10.0, "right"), (50.0, 25.0, 180.0, "left"),
            (5.0, 5.0, 5.0, None)]
    df = spark.createDataFrame(rows, "x double, y double, a double, d string")
    d = F.col("d")
    out = df.select(field.normalized_x(F.col("x"), F.col("y"), d).alias("nx"),
                    field.normalized_y(F.col("x"), F.col("y"), d).alias("ny"),
                    field.normalized_angle(F.col("a"), d).alias("na"), "x", "y", "d").collect()
    for r in out:
        if r.d is None:
            assert r.nx is None and r.ny is None and r.na is None
            continue
        back_x = 120 - r.ny if r.d == "left" else r.ny
        back_y = 160 / 3 - r.nx if r.d == "left" else r.nx
        assert back_x == pytest.approx(r.x) and back_y == pytest.approx(r.y)
    assert [r.na for r in out[:3]] == [170.0, 10.0, 360.0]


def test_turn_labels(spark):
    # lateral move towards the inside centre, away from the outside centre, a vertical move, and a missing lag
    rows = [(20.0, 10.0, 18.0, 10.0, 2.0), (32.0, 10.0, 30.0, 10.0, 2.0), (20.0, 15.0, 20.0, 10.0, 2.0),
            (20.0, 10.0, None, None, None), (20.0, 10.0, 18.0, 10.0, 0.5)]
    df = spark.createDataFrame(rows, "x double, y double, lx double, ly double, ls double")
    ang = field.displacement_degrees(F.col("x"), F.col("y"), F.col("lx"), F.col("ly"))
    got = [r[0] for r in df.select(field.turn_label(ang, F.col("x"), F.col("lx"), F.col("ls"))).collect()]
    assert got == ["inside", "outside", "vert", "vert", "vert"]


def test_window_frames_rounds_up(spark):
    df = spark.createDataFrame([(2.5,), (2.51,), (None,)], "t double")
    assert [r[0] for r in df.select(field.window_frames(F.col("t"))).collect()] == [25, 26, None]
    assert not math.isnan(field.OUTSIDE_CENTRE - 157 / 6)

