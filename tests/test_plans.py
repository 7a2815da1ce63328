"""Physical plans of the feature build: pushed scan filters, shared windows, no Python in the hot path."""

import re

import pytest

from slotbreak.plans import feature_jobs


def physical(spark, df) -> str:
    # The plan before adaptive re-planning shows every exchange that the query asks for.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.fixture(scope="module")
def feature_plan(spark, sf001):
    return physical(spark, feature_jobs.slot_feature_rows(spark, sf001))


def test_snap_filters_reach_the_tracking_scan(feature_plan):
    scans = [ln for ln in feature_plan.splitlines() if "FileScan parquet" in ln and "tracking.parquet" in ln]
    assert any("EqualTo(event,ball_snap)" in ln for ln in scans)
    assert any("EqualTo(frameType,SNAP)" in ln for ln in scans)


def test_tracking_scans_read_only_needed_columns(feature_plan):
    for ln in feature_plan.splitlines():
        if "FileScan parquet" in ln and "tracking.parquet" in ln:
            schema = re.search(r"ReadSchema: struct<([^>]*)>", ln).group(1)
            cols = {c.split(":")[0] for c in schema.split(",")}
            assert not cols & {"time", "jerseyNumber", "a", "dis", "o", "dir"}


def test_three_lags_share_one_window(feature_plan):
    lag_windows = [ln for ln in feature_plan.splitlines() if re.search(r"Window \[lag\(", ln)]
    assert len(lag_windows) == 1
    assert lag_windows[0].count("lag(") == 3


def test_no_python_in_the_feature_build(feature_plan):
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas", feature_plan)


def test_lag_window_reuses_the_join_partitioning(feature_plan):
    # Between the entity join and the per-slot aggregate, tracking rows are exchanged once.
    block = feature_plan[feature_plan.index("Window [lag("):]
    head = block.split("FileScan parquet")[0]
    assert head.count("Exchange hashpartitioning") == 1
