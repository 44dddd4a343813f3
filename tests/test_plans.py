"""Plan shape, skew and approximation checks on the sample data and on made-up skewed swipes."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from timeclerk.operators import punches
from timeclerk.plans import leave_queries, swipe_queries
from timeclerk.plans.context import SwipeData


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


CORE = ["validate_punches", "integrate_punches", "night_meal_summary", "attendance_calendar", "employee_attendance",
        "absence_streaks", "daily_totals", "duplicate_swipes"]


@pytest.mark.parametrize("name", CORE)
def test_core_reports_stay_in_the_jvm(spark, name):
    plan = _plan(getattr(swipe_queries, name)(spark, data_dir("sf0.001")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    for pairwise in ("CartesianProduct", "BroadcastNestedLoopJoin"):
        assert pairwise not in plan


def test_leave_summary_stays_in_the_jvm(spark):
    plan = _plan(leave_queries.leave_monthly_summary(spark, data_dir("sf0.001")))
    assert "Python" not in plan and "CartesianProduct" not in plan


def test_header_positions_are_broadcast_and_scan_is_pruned(spark):
    valid = SwipeData(spark, data_dir("sf0.001"), stage=False).valid
    plan = _plan(valid)
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan
    schemas = [part.split("ReadSchema: ")[1].split("\n")[0] for part in plan.split("FileScan")[1:]]
    assert schemas and all("modified" not in s for s in schemas)
    assert any("row_no" in s and "cells" in s for s in schemas)
    assert "PushedFilters: [IsNotNull(row_no), GreaterThan(row_no,6)" in plan


def test_hot_account_is_integrated_exactly(spark):
    random.seed(7)
    rows = []
    day = dt.date(2025, 3, 3)
    for i in range(4000):  # one shared account holds most swipes, with many repeats of the same second
        rows.append(("A00000000", day, f"{random.randint(0, 23):02d}:{random.randint(0, 59):02d}:00"))
    for acc in ("A1", "A2", "A3"):
        rows += [(acc, day, "08:00:00"), (acc, day, "17:30:00")]
    valid = spark.createDataFrame(rows, "account_id string, punch_date date, punch_time string").repartition(8)
    lines = spark.createDataFrame([("A00000000", "臨時", "C0", "共用", "S9", 1)],
                                  "account_id string, shift_class string, emp_id string, name string, shift_id string, "
                                  "line_count long")
    got = {r.account_id: r for r in punches.integrate_punches(valid, lines).collect()}
    hot = sorted(t for a, _, t in rows if a == "A00000000")
    assert got["A00000000"].punch_times == hot
    assert (got["A00000000"].first_time, got["A00000000"].last_time, got["A00000000"].punch_count) == (
        hot[0], hot[-1], len(hot))
    seq = punches.punch_sequence(punches.integrate_compact(valid, lines)).filter(F.col("account_id") == "A00000000")
    assert sorted(r.position for r in seq.collect()) == list(range(1, len(hot) + 1))


def test_swipes_of_overlapping_exports_are_shuffled_once_before_the_day(spark):
    day = dt.date(2025, 3, 3)
    rows = [("A1", day, "08:00:00", "a"), ("A1", day, "08:00:00", "a"), ("A1", day, "08:00:00", "b"), ("A1", day, "17:00:00", "b")]
    valid = spark.createDataFrame(rows, "account_id string, punch_date date, punch_time string, file string")
    days = punches.day_time_counts(valid, merge_exports=True)
    assert _plan(days).count("Exchange hashpartitioning") == 1
    assert [tuple(x) for x in days.first().time_counts] == [("08:00:00", 2), ("17:00:00", 1)]


def test_swipes_are_not_counted_before_their_day_is_brought_together(spark):
    day = dt.date(2025, 3, 3)
    valid = spark.createDataFrame([("A1", day, "08:00:00"), ("A1", day, "08:00:00")], "account_id string, punch_date date, punch_time string")
    days = punches.day_time_counts(valid)
    before_shuffle = _plan(days).split("Exchange hashpartitioning")[1:]
    assert len(before_shuffle) == 1 and "Aggregate" not in before_shuffle[0]
    assert [tuple(x) for x in days.first().time_counts] == [("08:00:00", 2)]


def test_headcount_estimate_bounds(spark):
    folder = data_dir("sf0.01")
    approx = {r.punch_date: r for r in swipe_queries.approx_daily_headcount(spark, folder).collect()}
    valid = swipe_queries.validate_punches(spark, folder)
    exact = {r.punch_date: r for r in valid.groupBy("punch_date").agg(
        F.count_distinct("account_id").alias("n"), F.count(F.lit(1)).alias("swipes")).collect()}
    assert set(approx) == set(exact)
    for d, e in exact.items():
        a = approx[d]
        assert a.swipe_count == e.swipes
        if e.n < 100:
            assert a.approx_accounts == e.n
        else:
            assert abs(a.approx_accounts - e.n) <= 0.05 * e.n


def test_roster_lines_prefer_null_then_smallest(spark):
    valid_roster = spark.createDataFrame(
        [("f", "s", 2, "A1", "C2", "乙", "Day", "S2"), ("f", "s", 3, "A1", None, "甲", "Day", "S1"),
         ("f", "s", 4, "A1", "C1", "丙", "Day", None), ("f", "s", 5, "A2", "C3", "丁", "Day", "S3"),
         ("f", "s", 6, "A2", "C3", "丁", "Day", "S1")],
        "file string, sheet string, row_no long, account_id string, emp_id string, name string, shift_class string, "
        "shift_id string",
    )
    got = {r.account_id: r for r in punches.roster_lines(valid_roster).collect()}
    assert (got["A1"].emp_id, got["A1"].name, got["A1"].shift_id, got["A1"].line_count) == (None, "甲", "S1", 3)
    assert (got["A2"].shift_id, got["A2"].line_count) == ("S1", 2)
