"""Tests for physical query plans with automatic broadcast joins disabled."""

import re

import pytest

from starmart.cli import named_queries
from starmart.dashboard.breakdowns import dashboard_cube
from starmart.sources.datasets import load
from starmart.warehouse.columns import parse_for_reporting
from tests.support import get_executed_plan


@pytest.fixture
def plan_of(spark, awkward_data, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return lambda name: get_executed_plan(named_queries()[name](spark, awkward_data))


@pytest.mark.parametrize(
    "name",
    [
        "attendance_vs_diploma",
        "check_ins_outside_subscription",
        "country_trend_growth",
        "dashboard_sample",
        "filtered_dashboard_kpis",
        "gapless_row_numbers",
        "track_transitions",
    ],
)
def test_plan_avoids_cross_joins_nested_loops_python_udfs_and_single_partition(
    plan_of, name
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|SinglePartition", plan_of(name)
    )


def test_scan_prunes_unused_columns(plan_of):
    assert "ReadSchema: struct<country:string,subscription_progress:string>" in plan_of(
        "progress_by_country"
    )


def test_student_name_filter_is_pushed_down(plan_of):
    assert "EqualTo(student_name,Alice)" in plan_of("students_named")


def test_top_students_avoids_global_sort(plan_of):
    assert "TakeOrderedAndProject" in plan_of("top_students")


def test_cube_does_not_shuffle_by_student_after_explode(spark, awkward_data):
    plan = get_executed_plan(
        dashboard_cube(
            parse_for_reporting(load(spark, awkward_data, "raw_subscriptions"))
        )
    )
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*)", plan[: plan.index("Generate")]
    )
    assert len(shuffle_keys) == 1 and "student" not in shuffle_keys[0]


def test_student_queries_scan_and_shuffle_attendance_once(plan_of):
    for name in ("top_students", "students_without_attendance"):
        plan = plan_of(name).partition("Initial Plan")[0]
        assert plan.count("FileScan") == 2
        assert (
            len(re.findall(r"Exchange hashpartitioning\(student_id#\d+L, \d+\)", plan))
            == 2
        )
        assert "~student_id" not in plan
