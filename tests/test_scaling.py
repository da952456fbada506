"""Tests for shuffle volume and for partition counts that scale with the input to keep task size bounded."""

import re
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from itertools import combinations
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from starmart.attendance.linking import link_students
from starmart.attendance.modules import module_coverage
from starmart.attendance.participation import (
    students_per_session,
    top_students,
    unique_students_per_module,
)
from starmart.attendance.teaching import student_main_instructor
from starmart.dashboard.breakdowns import dashboard_cube
from starmart.dashboard.charts import chart_tables
from starmart.graph.jobs import GraphStore
from starmart.models.experience import impute_experience
from starmart.models.features import FeatureSet
from starmart.models.outcomes import train_diploma_model
from starmart.models.recommendations import recommend_modules
from starmart.operators.constraints import find_foreign_key_violations
from starmart.plans.checkpoints import materialize
from starmart.sources.datasets import load
from starmart.streaming import check_ins
from starmart.warehouse.columns import (
    BIRTH,
    END,
    EXPERIENCE,
    HAS_DIPLOMA,
    PROGRESS,
    START,
    parse_for_reporting,
)
from starmart.warehouse.star import build_star, dim_course_offering, dim_instructor
from tests.support import to_multiset, get_executed_plan

STUDENTS, CLASS_SIZE = 400, 20
NUM_EDGES = STUDENTS * CLASS_SIZE
ROWS_PER_TASK = 500


@pytest.fixture(autouse=True)
def small_tasks(configure, many_partitions):
    configure(
        {
            "spark.starmart.rowsPerTask": str(ROWS_PER_TASK),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def lists(spark):
    """Return students, sessions and attendance for classes of 20 students who attend all 20 class sessions."""
    ids = spark.range(STUDENTS).selectExpr("id", f"id DIV {CLASS_SIZE} AS class")
    class_sessions_expr = f"explode(sequence(class * {CLASS_SIZE}, (class + 1) * {CLASS_SIZE} - 1)) AS session_id"
    return (
        ids.selectExpr("id AS student_id", "concat('s', id) AS student_name"),
        ids.selectExpr(
            "id AS session_id",
            "concat('i', class) AS instructor",
            "concat('m', class) AS module_name",
        ),
        ids.selectExpr(
            "id AS student_id",
            class_sessions_expr,
            "TIMESTAMP_NTZ '2024-01-01' AS checked_in_at",
        ),
    )


def shuffled(rows, metric: str = "shuffleRecordsWritten") -> int:
    """Execute the DataFrame and sum a metric over the shuffle exchanges in its plan."""

    def sum_metric(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_metric(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_metric(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return node_value + sum(
            sum_metric(node.children().apply(i)) for i in range(node.children().size())
        )

    rows.collect()
    return sum_metric(rows._jdf.queryExecution().executedPlan())


@contextmanager
def writes(measure=shuffled, path_part: str = ""):
    """Record `measure(df)` for each Parquet write in the block whose path contains `path_part`."""
    original_write = DataFrameWriter.parquet
    measurements = []

    def measure_and_write(writer: DataFrameWriter, path: str) -> None:
        if path_part in path:
            measurements.append(measure(writer._df))
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", measure_and_write):
        yield measurements


def test_feature_vector_includes_only_hash_buckets_seen_in_training(spark):
    df = spark.range(1000).selectExpr(
        "id / 10 AS age", "IF(id > 0, id, NULL) AS instructor", "id % 3 AS track"
    )
    for stage in FeatureSet(("age",), ("instructor", "track")).stages(
        df.filter("track < 2")
    ):
        df = stage.transform(df)
    assert not df.schema["features"].metadata
    rows = df.collect()
    training_rows = [row for row in rows if row.track < 2]
    hashed_cols = ("hashed_category_0", "hashed_category_1")
    used_buckets = sorted(
        {
            (name, bucket)
            for row in training_rows
            for name in hashed_cols
            for bucket in row[name].indices
        }
    )
    for row in rows:
        row_buckets = {
            (name, bucket) for name in hashed_cols for bucket in row[name].indices
        }
        assert row.features.toArray().tolist() == [
            row.age,
            0,
            *(key in row_buckets for key in used_buckets),
        ]


def test_diploma_model_feature_count_is_bounded_by_category_cardinality(
    spark, awkward_data, tmp_path
):
    df = parse_for_reporting(load(spark, awkward_data, "raw_subscriptions"))
    categories = (
        "track_name",
        "product_schedule",
        "industry",
        "country",
        "hackerspace",
        "instructor_full_name",
    )
    total_cardinality = sum(
        len(set(column)) for column in zip(*df.select(*categories).collect())
    )
    assert (
        train_diploma_model(df, "2024-01-01", str(tmp_path)).stages[-1].numFeatures
        <= 4 + total_cardinality
    )


@pytest.fixture
def ended(spark):
    """Return one ended subscription per student, with two distinct values in each of six categorical columns."""
    categories = (
        "track_name",
        "product_schedule",
        "industry",
        "country",
        "hackerspace",
        "instructor_full_name",
    )
    return spark.range(STUDENTS, numPartitions=2).selectExpr(
        "id AS row_no",
        *(
            f"string(getbit(id, {bit})) AS {name}"
            for bit, name in enumerate(categories)
        ),
        f"double(id % 7) AS {EXPERIENCE}",
        f"int(id % 3 = 0) AS {HAS_DIPLOMA}",
        f"TIMESTAMP_NTZ '1990-01-01' AS {BIRTH}",
        f"TIMESTAMP_NTZ '2023-01-01' AS {START}",
        f"TIMESTAMP_NTZ '2023-06-01' AS {END}",
    )


@pytest.fixture
def hashings(spark):
    """Yield an accumulator counting the non-null values passed to any FeatureHasher when the optimized plans run."""
    hash_count = spark.sparkContext.accumulator(0)
    original_transform = FeatureHasher._transform

    @F.udf("string")
    def count_value(value):
        hash_count.add(int(value is not None))
        return value

    def transform_and_count(hasher, rows):
        return original_transform(
            hasher,
            rows.withColumns(
                {name: count_value(name) for name in hasher.getInputCols()}
            ),
        )

    with mock.patch.object(FeatureHasher, "_transform", transform_and_count):
        yield hash_count


def test_bucket_discovery_hashes_each_distinct_value_once(ended, hashings):
    FeatureSet((), ("industry", "country")).stages(ended)
    assert hashings.value == 2 * 2


def test_diploma_model_hashes_each_training_row_once(ended, hashings, tmp_path):
    train_diploma_model(ended, "2024-01-01", str(tmp_path))
    assert hashings.value == 6 * (2 + STUDENTS)


def test_experience_model_hashes_each_training_row_once(ended, hashings):
    impute_experience(ended, "2024-01-01")
    assert hashings.value == 2 * (2 + STUDENTS)


def test_diploma_model_prunes_unused_columns(ended, tmp_path):
    df = ended.withColumn(
        "student", F.raise_error("an unused column was computed").cast("string")
    )
    assert (
        train_diploma_model(df, "2024-01-01", str(tmp_path))
        .stages[-1]
        .summary.totalIterations
        > 0
    )


def test_linking_avoids_join_explosion_for_duplicate_names_in_one_session(spark):
    # The names are synthetic.
    ids = spark.range(200)
    subscriptions = ids.selectExpr(
        "id AS row_no",
        "'Ann' AS student",
        "'Bo Li' AS instructor_full_name",
        f"TIMESTAMP_NTZ '2024-01-01' AS {START}",
        f"TIMESTAMP_NTZ '2024-03-01' + make_dt_interval(int(id)) AS {END}",
    )
    students = ids.selectExpr("id AS student_id", "'Ann' AS student_name")
    sessions = spark.sql(
        "SELECT 1L AS session_id, 'Li, Bo' AS instructor, '2024-02-01' AS session_date"
    )
    with writes(lambda df: df.count()) as row_counts:
        actual = to_multiset(
            link_students(
                subscriptions,
                students,
                sessions,
                ids.selectExpr("id AS student_id", "1L AS session_id"),
            )
        )
    assert actual == Counter((row_no, None, 200, 1) for row_no in range(200))
    assert max(row_counts) <= 200


def test_linking_shuffles_each_name_and_session_once_to_score_candidates(spark, lists):
    # The names are synthetic, with letters in place of digits.
    def digits_to_letters(column: str) -> str:
        return f"translate({column}, '0123456789', 'abcdefghij')"

    students = lists[0].selectExpr(
        "student_id", f"'Ann ' || {digits_to_letters('student_name')} AS student_name"
    )
    sessions = lists[1].selectExpr(
        "session_id",
        f"{digits_to_letters('instructor')} AS instructor",
        "'2024-02-01' session_date",
    )
    subscriptions = students.join(
        sessions, F.expr("student_id = session_id")
    ).selectExpr(
        "student_id AS row_no",
        "student_name AS student",
        "instructor AS instructor_full_name",
        f"TIMESTAMP_NTZ '2024-01-01' AS {START}",
        f"TIMESTAMP_NTZ '2024-03-01' AS {END}",
    )
    with writes(
        lambda df: shuffled(df) if "equal" in df.columns else 0
    ) as candidate_shuffle_records:
        linked = link_students(subscriptions, students, sessions, lists[2])
    assert 0 < sum(candidate_shuffle_records) <= 3 * STUDENTS
    assert "lane" not in get_executed_plan(linked)
    assert to_multiset(linked) == Counter(
        (n, n, 1, CLASS_SIZE) for n in range(STUDENTS)
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 1 << 20], ids=["large batch", "small batch"]
)
def test_daily_counts_do_not_materialize_batch_or_reshuffle_modules(
    spark, lists, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("starmart.operators.joins._BROADCAST_BYTES", broadcast_bytes)
    raw = lists[2].selectExpr(
        "string(student_id)", "string(session_id)", "checked_in_at"
    )
    job = check_ins.DailyModuleAttendance(spark, str(tmp_path), lists[1])
    job.apply(raw.filter("bigint(session_id) % 2 = 0"), version=1)
    with writes(
        lambda rows: get_executed_plan(rows).partition("\n+- == Initial Plan")[0]
    ) as plans:
        job.apply(raw, version=2)
    assert len(plans) == 2
    state_plan, counts_plan = plans
    assert ("LeftSemi" in state_plan) == bool(broadcast_bytes)
    assert get_max_shuffle_partitions(counts_plan, "session_id", "module_name") == 0
    assert {row[2:] for row in job.result().collect()} == {(CLASS_SIZE**2, CLASS_SIZE)}


@pytest.mark.parametrize("whole_keys", [False, True])
def test_instructor_and_offering_dimensions_share_one_extract_scan(
    spark, awkward_data, whole_keys
):
    extract = parse_for_reporting(load(spark, awkward_data, "raw_subscriptions"))
    with_nulls = extract.withColumns(
        dict.fromkeys(["group_name", "instructor_email"], F.lit(None).cast("string"))
    )
    with_duplicates = extract.union(extract).union(with_nulls)
    source_df = materialize(
        with_duplicates.withColumn("row_no", F.monotonically_increasing_id())
    )

    def scans_source_for_dimensions(df) -> bool:
        dimension_cols = {"instructor_email", "track_name"} & set(df.columns)
        return bool(
            dimension_cols and set(df.inputFiles()) & set(source_df.inputFiles())
        )

    with writes(scans_source_for_dimensions) as scans:
        star = build_star(source_df, lambda df: df, whole_keys)
    assert sum(scans) == 1
    assert to_multiset(star.dim_instructor) == to_multiset(dim_instructor(source_df))
    assert to_multiset(star.dim_course_offering) == to_multiset(
        dim_course_offering(source_df, star.dim_instructor, whole_keys)
    )


def test_charts_share_one_aggregation_and_keep_null_categories_and_empty_total(spark):
    flat = spark.createDataFrame(
        [*[(1, datetime(2024, 1, 5), "TN", "F", 1.0)] * 2, (0, None, None, "F", 0.25)],
        f"{HAS_DIPLOMA} INT, {START} TIMESTAMP_NTZ, country STRING, student_gender STRING, {PROGRESS} DOUBLE",
    )
    charts = chart_tables(flat)
    assert get_executed_plan(charts).partition("Initial Plan")[0].count("Exchange") == 2
    graduate_stats = (2, 1.0, 1.0)
    non_graduate_stats = (1, 0.25, 0.0)
    overall_stats = (3, 0.75, 2 / 3)
    assert to_multiset(charts) == Counter(
        [
            *(
                (*key, *graduate_stats)
                for key in [("diploma", "1"), ("month", "2024-01"), ("country", "TN")]
            ),
            *(
                (*key, *non_graduate_stats)
                for key in [("diploma", "0"), ("month", None), ("country", None)]
            ),
            *((*key, *overall_stats) for key in [("gender", "F"), ("total", None)]),
        ]
    )
    assert chart_tables(flat.limit(0)).collect() == [("total", None, 0, None, None)]


def get_max_shuffle_partitions(plan: str, *keys: str) -> int:
    """Return the largest partition count among shuffles on exactly these keys, or 0 if there are none."""
    keys_pattern = "".join(rf"{key}#\d+L?, " for key in keys)
    return max(
        map(int, re.findall(rf"hashpartitioning\({keys_pattern}(\d+)\)", plan)),
        default=0,
    )


def test_recommendations_are_ranked_without_shuffling_candidates(spark):
    sessions = spark.range(40).selectExpr(
        "id AS session_id", "format_string('m%02d', id) AS module_name"
    )
    histories = list(combinations(range(40), 2))
    attendance_rows = [
        (student, session)
        for student, history in enumerate(histories)
        for session in history
    ]
    attendance = spark.createDataFrame(attendance_rows, ["student_id", "session_id"])
    attendance = attendance.selectExpr(
        "*", "TIMESTAMP_NTZ '2024-01-01' AS checked_in_at"
    )
    with writes() as shuffle_records:
        recommendations = recommend_modules(sessions, attendance, "2024-07-01")
    assert max(*shuffle_records, shuffled(recommendations)) < 10 * len(histories)
    unseen_modules = (
        [f"m{module:02d}" for module in range(40) if module not in history]
        for history in histories
    )
    assert to_multiset(recommendations) == Counter(
        (student, i + 1, modules[i])
        for student, modules in enumerate(unseen_modules)
        for i in range(5)
    )


def test_main_instructor_partitions_scale_with_input(lists):
    result = student_main_instructor(*lists)
    assert (
        get_max_shuffle_partitions(get_executed_plan(result), "student_id")
        >= NUM_EDGES / ROWS_PER_TASK
    )
    assert to_multiset(result) == Counter(
        (n, f"i{n // CLASS_SIZE}", CLASS_SIZE, 1, 1.0) for n in range(STUDENTS)
    )


def test_cube_partition_count_accounts_for_all_sixteen_grouping_sets(
    spark, awkward_data
):
    df = (
        parse_for_reporting(load(spark, awkward_data, "raw_subscriptions"))
        .limit(1)
        .drop("student")
    )
    cube = dashboard_cube(df.selectExpr("*", "explode(sequence(1, 1000)) AS student"))
    assert (
        get_max_shuffle_partitions(get_executed_plan(cube), "student")
        == 16 * 1000 / ROWS_PER_TASK
    )
    assert to_multiset(cube.select("rolled_up", "unique_students")) == Counter(
        (grouping_id, 1000) for grouping_id in range(16)
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_check_in_batch_is_shuffled_once_unless_many_ids_are_unknown(
    spark, lists, tmp_path, broadcast
):
    students, sessions, attendance = lists
    job = check_ins.AttendedEdges(
        spark, str(tmp_path), students.offset(1), sessions.filter("session_id != 7")
    )
    batch = attendance.selectExpr(
        "string(student_id)", "string(session_id)", "checked_in_at"
    )
    with mock.patch.dict(
        vars(check_ins), {} if broadcast else {"_BROADCAST_IDS": 0}
    ), writes() as shuffle_records:
        job.apply(batch, 1)
    assert not broadcast or sum(shuffle_records) < 1.5 * NUM_EDGES
    assert to_multiset(job.result().drop("last_check_in")) == to_multiset(
        attendance.filter("student_id != 0 AND session_id != 7")
    )


def test_module_coverage_partitions_scale_with_input(lists):
    result = module_coverage(*lists)
    assert (
        get_max_shuffle_partitions(
            get_executed_plan(result), "module_name", "student_id"
        )
        >= NUM_EDGES / ROWS_PER_TASK
    )
    assert to_multiset(result) == Counter(
        (f"m{n}", CLASS_SIZE, 0, 0, CLASS_SIZE, 0.05) for n in range(20)
    )


def test_foreign_key_check_partitions_scale_with_input(lists):
    students, _, attendance = lists
    violations = find_foreign_key_violations(
        attendance, "student_id", students.filter("student_id > 1"), "student_id"
    )
    assert (
        get_max_shuffle_partitions(get_executed_plan(violations), "key_value")
        >= NUM_EDGES / ROWS_PER_TASK
    )
    assert to_multiset(violations) == {(0, CLASS_SIZE): 1, (1, CLASS_SIZE): 1}


def test_participation_query_partitions_scale_with_input(lists):
    students, sessions, attendance = lists
    for result, keys in (
        (top_students(students, attendance), ["student_id"]),
        (students_per_session(sessions, attendance), ["session_id"]),
        (
            unique_students_per_module(sessions, attendance),
            ["module_name", "student_id"],
        ),
    ):
        assert (
            get_max_shuffle_partitions(get_executed_plan(result), *keys)
            >= NUM_EDGES / ROWS_PER_TASK
        )
        assert {row[1] for row in result.collect()} == {CLASS_SIZE}
