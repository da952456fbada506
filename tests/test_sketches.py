"""Tests comparing sketch estimates and samples with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from starmart.attendance.records import load_parsed
from starmart.dashboard.queries import dashboard_sample
from starmart.sketches import queries
from starmart.sketches.audiences import ModuleAudienceSketches, estimate_rolling_reach
from starmart.sketches.distributions import find_heavy_hitters
from starmart.warehouse.columns import DATES, EXPERIENCE
from tests.brute_force import group_by_key
from tests.support import to_multiset, check_each_data_set, run_reference_sql


def close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (estimate == 0) == (
        exact == 0
    )


def test_approx_students_per_module(spark, data_sets):
    def check(data_dir):
        counts = run_reference_sql(
            """SELECT module_name, year(checked_in_at) AS year, count(DISTINCT student_id)
               FROM check_ins JOIN parsed_sessions USING (session_id)
               GROUP BY module_name, ROLLUP (year)""",
            data_dir,
        )
        exact = {row[:2]: row[2] for row in counts}
        actual = queries.approx_students_per_module(spark, data_dir).collect()
        assert Counter(row[:2] for row in actual) == Counter(exact.keys())
        assert all(close(row.approx_students, exact[row[:2]]) for row in actual)

    check_each_data_set(spark, data_sets, check)


def test_sketches_from_overlapping_batches_match_single_batch(
    spark, awkward_data, tmp_path
):
    sessions, attendance = load_parsed(spark, awkward_data, "sessions", "attendance")
    for batch_filter in ("session_id < 30", "session_id > 10"):
        ModuleAudienceSketches(spark, str(tmp_path)).extend(
            sessions, attendance.filter(batch_filter)
        )
    expected = queries.approx_students_per_module(spark, awkward_data)
    assert to_multiset(
        ModuleAudienceSketches(spark, str(tmp_path)).estimates()
    ) == to_multiset(expected)


def test_approx_rolling_reach(spark, data_sets):
    def check(data_dir):
        check_ins = run_reference_sql(
            "SELECT checked_in_at::DATE, student_id FROM parsed_attendance", data_dir
        )
        students_by_day = dict(
            group_by_key(check_in for check_in in check_ins if None not in check_in)
        )
        calendar = (
            [
                min(students_by_day) + timedelta(n)
                for n in range((max(students_by_day) - min(students_by_day)).days + 1)
            ]
            if students_by_day
            else []
        )
        actual = sorted(queries.approx_rolling_reach(spark, data_dir).collect())
        assert [row.reach_day for row in actual] == calendar
        for day, *estimates in actual:
            for window_days, estimate in zip((1, 7, 28), estimates):
                students = set().union(
                    *(
                        students_by_day.get(day - timedelta(n), ())
                        for n in range(window_days)
                    )
                )
                assert close(estimate, len(students))

    check_each_data_set(spark, data_sets, check)


def test_high_cardinality_estimates_ignore_duplicates_and_row_order(spark):
    check_ins = spark.range(0, 200_000, 1, 1).selectExpr(
        "id AS student_id", "TIMESTAMP_NTZ '2024-01-01 09:00:00' AS checked_in_at"
    )
    baseline = estimate_rolling_reach(check_ins).first()
    assert close(baseline.students_1d, 200_000)
    assert (
        estimate_rolling_reach(check_ins.union(check_ins).repartition(5)).first()
        == baseline
    )


def test_approx_quantiles(spark, data_sets):
    def check(data_dir):
        actual = queries.approx_fill_quantiles(spark, data_dir).collect()
        assert len(actual) == 25
        for name, value_expr in {
            EXPERIENCE: EXPERIENCE,
            **{d: f"epoch({d})" for d in DATES},
        }.items():
            reference_rows = run_reference_sql(
                f"SELECT {value_expr} FROM typed_extract WHERE {name} IS NOT NULL",
                data_dir,
            )
            values = sorted(v for (v,) in reference_rows)
            quantiles = sorted(row[1:] for row in actual if row.column_name == name)
            assert [row[:2] for row in quantiles] == [
                (percentile, len(values)) for percentile in (5, 25, 50, 75, 95)
            ]
            for percentile, num_values, estimate in quantiles:
                assert estimate in (values or [None])
                assert (
                    bisect_left(values, estimate)
                    <= (percentile / 100 + 0.005) * num_values
                )
                assert (
                    bisect_right(values, estimate)
                    >= (percentile / 100 - 0.005) * num_values
                )

    check_each_data_set(spark, data_sets, check)


def test_approx_heavy_hitters(spark, data_sets):
    table_by_column = {
        "session_id": "parsed_attendance",
        **dict.fromkeys(
            ("group_name", "instructor_full_name", "hackerspace"), "typed_extract"
        ),
    }

    def check(data_dir):
        actual = queries.approx_dominant_values(spark, data_dir).collect()
        for name, table in table_by_column.items():
            exact = dict(
                run_reference_sql(
                    f"SELECT {name}::TEXT, count({name}) FROM {table} GROUP BY 1",
                    data_dir,
                )
            )
            total = sum(exact.values())
            estimates = {
                row.key_value: row.approx_rows
                for row in actual
                if row.column_name == name
            }
            assert {
                value for value, count in exact.items() if count >= 0.01 * total
            } <= set(estimates)
            for value, estimate in estimates.items():
                assert abs(estimate - exact[value]) <= 0.005 * total <= exact[value]

    check_each_data_set(spark, data_sets, check)


def test_heavy_hitter_at_threshold_is_found_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    df = spark.range(0, 400_000, 1, 16).selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS value"
    )
    assert [row.key_value for row in find_heavy_hitters(df, ["value"]).collect()] == [
        "-1"
    ]


def test_dashboard_sample(spark, data_sets):
    def check(data_dir):
        population = run_reference_sql(
            "SELECT row_no, country, subscription_progress FROM measured_extract",
            data_dir,
        )
        stratum_sizes = Counter(country for _, country, _ in population)
        sample = dashboard_sample(spark, data_dir).collect()
        assert len({row[:3] for row in sample} & set(population)) == len(sample)
        assert Counter(row.country for row in sample) == {
            c: math.ceil(n / 20) for c, n in stratum_sizes.items()
        }
        assert sum(row.weight for row in sample) == pytest.approx(len(population))
        if population:
            progress = np.array([row[2] for row in population])
            estimate = sum(
                row.weight * row.subscription_progress for row in sample
            ) / len(population)
            assert abs(estimate - progress.mean()) <= 5 * progress.std() / math.sqrt(
                len(sample)
            )

    check_each_data_set(spark, data_sets, check)
