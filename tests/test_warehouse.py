"""Tests for the star schema refresh, using a synthetic extract small enough to verify by hand."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from starmart.dashboard.publishing import FLAT_EXPORT, publish_warehouse
from starmart.plans.checkpoints import get_checkpoint_dir
from starmart.plans.stages import StageError
from starmart.sources import tables
from starmart.sources.database import Database, embedded_database
from starmart.sources.datasets import load
from starmart.warehouse import jobs
from starmart.warehouse.cleaning import compute_imputation_statistics
from starmart.warehouse.schema import (
    DIM_STUDENT,
    DIM_TIME,
    FACT_SUBSCRIPTION,
    STAR_TABLES,
)
from starmart.warehouse.star import flatten_star
from tests.handmade import EXTRACT_CSV
from tests.support import to_multiset

EXPECTED_FACTS = Counter(
    [
        (1, 1, 1, 1, 4, 7, 1.0, 1),
        (2, 1, 2, 1, 4, 8, 0.5, 0),
        (3, 2, 3, 2, 5, 8, 0.0, 0),
        (4, 2, 1, 2, 5, 9, 0.875, 1),
        (5, 2, 4, 3, 6, 8, 0.125, 0),
    ]
)


@pytest.fixture(scope="module")
def saved(tmp_path_factory):
    def write_extract(text: str, encoding: str = "utf-8") -> str:
        path = tmp_path_factory.mktemp("extract") / "extract.csv"
        path.write_bytes(text.encode(encoding))
        return str(path)

    return write_extract


@pytest.fixture(scope="module")
def schema(spark):
    return tables.create_scratch_schema(spark)


@pytest.fixture(scope="module")
def star(spark, saved, schema):
    jobs.refresh_star(
        spark, saved(EXTRACT_CSV.replace("\n", "\r\n", 1), "utf-8-sig"), schema
    )
    return jobs.prepare_star(jobs.read_extract(spark, saved(EXTRACT_CSV)))


def read_subscription_facts(spark, schema) -> Counter:
    return to_multiset(tables.read_table(spark, schema, FACT_SUBSCRIPTION))


def test_imputation_statistics(spark, saved):
    assert compute_imputation_statistics(
        jobs.read_extract(spark, saved(EXTRACT_CSV))
    ).first() == (
        3.0,
        "F",
        "IT",
        datetime(1991, 1, 1),
        datetime(2024, 1, 16, 12),
        datetime(2024, 3, 16, 12),
        datetime(2024, 3, 25, 12),
    )


def test_stored_tables_match_declared_schemas(spark, star, schema):
    assert read_subscription_facts(spark, schema) == EXPECTED_FACTS
    for table in STAR_TABLES:
        assert spark.table(f"{schema}.{table.name}").dtypes == list(
            table.columns.items()
        )


def test_rerun_replaces_orphaned_files_of_dropped_table(
    spark, saved, star, schema, tmp_path
):
    spark.sql(f"DROP TABLE {schema}.fact_subscription")
    assert read_subscription_facts(spark, schema) == EXPECTED_FACTS
    checkpoints_before = set(Path(get_checkpoint_dir(spark)).rglob("rows*"))
    flat = jobs.export_flat_csv(
        spark, saved(EXTRACT_CSV, "cp1252"), schema, str(tmp_path)
    )
    assert set(Path(get_checkpoint_dir(spark)).rglob("rows*")) == checkpoints_before
    assert read_subscription_facts(spark, schema) == EXPECTED_FACTS
    assert to_multiset(flat) == to_multiset(flatten_star(star))
    assert len(flat.columns) == 26


def test_failed_load_keeps_existing_tables_readable_and_rerun_succeeds(
    spark, star, schema
):
    failing_star = star._replace(
        dim_time=star.dim_time.limit(1),
        fact_subscription=star.fact_subscription.filter(
            "raise_error('stopped by the test') IS NULL"
        ),
    )
    with pytest.raises(StageError, match="'load'"):
        jobs.store_star(failing_star, schema)
    assert (
        read_subscription_facts(spark, schema)
        == to_multiset(spark.table(f"{schema}.fact_subscription"))
        == EXPECTED_FACTS
    )
    assert (
        to_multiset(spark.table(f"{schema}.dim_time"))
        == to_multiset(jobs.read_star(spark, schema).dim_time)
        == to_multiset(star.dim_time)
    )
    jobs.store_star(
        star._replace(fact_subscription=star.fact_subscription.limit(2)), schema
    )
    assert spark.table(f"{schema}.fact_subscription").count() == 2
    jobs.store_star(star, schema)
    assert read_subscription_facts(spark, schema) == EXPECTED_FACTS
    assert to_multiset(tables.read_table(spark, schema, DIM_TIME)) == to_multiset(
        star.dim_time
    )


def test_foreign_key_violation_preserves_existing_tables(spark, star, schema):
    with pytest.raises(
        StageError, match="'check keys'.*fact_subscription.diploma_time_id"
    ):
        jobs.store_star(
            star._replace(dim_time=star.dim_time.filter("time_id < 8")), schema
        )
    assert (
        to_multiset(spark.table(f"{schema}.dim_time"))
        == to_multiset(jobs.read_star(spark, schema).dim_time)
        == to_multiset(star.dim_time)
    )


@pytest.mark.parametrize(
    ("text", "stage", "complaint"),
    [
        (None, "extract", "PATH_NOT_FOUND"),
        (
            EXTRACT_CSV.replace("Student,", "Pupil,").replace("Country", "country"),
            "extract",
            "Student, Country",
        ),
        (
            EXTRACT_CSV.replace("50%", "half"),
            "clean",
            "unreadable subscription_progress: half",
        ),
        (
            EXTRACT_CSV.replace("True", "Yes"),
            "clean",
            "unreadable subscription_has_diploma: Yes",
        ),
        (
            EXTRACT_CSV.replace(",8,", ",8 years,"),
            "clean",
            "unreadable professional_experience",
        ),
        (
            EXTRACT_CSV.replace(",IT,", ",,").replace("Retail", ""),
            "clean",
            "missing in every row: industry",
        ),
    ],
    ids=["no file", "absent columns", "progress", "flag", "experience", "no industry"],
)
def test_invalid_input_reports_failed_stage_and_preserves_tables(
    spark, saved, star, schema, text, stage, complaint
):
    with pytest.raises(StageError, match=complaint) as exc_info:
        jobs.refresh_star(spark, saved(text) if text else saved("") + ".absent", schema)
    assert exc_info.value.stage == stage
    assert read_subscription_facts(spark, schema) == EXPECTED_FACTS


@pytest.mark.parametrize(("whole_keys", "facts"), [(False, 10), (True, 5)])
def test_changed_attributes_fan_out_facts_unless_joined_on_full_keys(
    spark, saved, whole_keys, facts
):
    changed_csv = EXTRACT_CSV.replace(",2.0,", ",2.4,").replace("MSc", "PhD", 1)
    star = jobs.prepare_star(jobs.read_extract(spark, saved(changed_csv)), whole_keys)
    assert star.fact_subscription.count() == facts
    ana_df = DIM_STUDENT.conform(star.dim_student).filter("student = 'Ana'")
    assert to_multiset(
        ana_df.select("student_id", "professional_experience")
    ) == Counter([(1, 2), (4, 2)])


def test_all_null_date_column_produces_null_foreign_keys(spark, saved):
    missing_dates_csv = EXTRACT_CSV.replace("2024-03-10", "").replace("2024-04-10", "")
    star = jobs.prepare_star(jobs.read_extract(spark, saved(missing_dates_csv)))
    assert star.dim_time.count() == 6
    assert to_multiset(flatten_star(star).select("diploma_date", "diploma_year")) == {
        (None, None): 5
    }


def test_key_validation_reports_all_violations(star):
    invalid_star = star._replace(
        dim_student=star.dim_student.union(star.dim_student.filter("student_id = 1")),
        dim_instructor=star.dim_instructor.replace(2, None),
        dim_time=star.dim_time.filter("time_id < 8"),
    )
    with pytest.raises(ValueError) as exc_info:
        jobs.validate_keys(invalid_star)
    assert str(exc_info.value) == (
        "broken keys: dim_course_offering.instructor_id (1 values), dim_instructor.instructor_id (1 values), "
        "dim_student.student_id (1 values), fact_subscription.diploma_time_id (2 values)"
    )


def test_all_missing_database_settings_are_reported(spark):
    with pytest.raises(StageError, match="'configure'.*url, password, schema"):
        jobs.load_star_database(spark.range(1), {"user": "someone", "password": None})


def test_database_load_is_idempotent_and_export_matches_catalog(
    spark, saved, star, schema, tmp_path
):
    raw = jobs.read_extract(spark, saved(EXTRACT_CSV))
    with embedded_database(spark) as settings:
        assert to_multiset(jobs.load_star_database(raw, settings)) == to_multiset(
            jobs.load_star_database(raw, settings)
        )
        for table in STAR_TABLES:
            stored_df = Database.from_settings(spark, settings).read(table)
            assert to_multiset(stored_df) == to_multiset(
                tables.read_table(spark, schema, table)
            )
        database_export = to_multiset(
            jobs.export_database_tables(spark, settings, str(tmp_path))
        )
    assert database_export == to_multiset(
        jobs.export_star_tables(spark, schema, str(tmp_path))
    )


def test_insert_resumes_after_partial_commit_and_database_enforces_foreign_keys(
    spark, star
):
    with embedded_database(spark) as settings:
        database = Database.from_settings(spark, settings)
        database.reset(STAR_TABLES)
        database.insert(star.dim_time.filter("time_id < 4"), DIM_TIME)
        database.insert(star.dim_time, DIM_TIME)
        assert to_multiset(database.read(DIM_TIME)) == to_multiset(star.dim_time)
        with pytest.raises(Py4JJavaError, match="foreign key"):
            database.insert(star.fact_subscription, FACT_SUBSCRIPTION)


def test_publishing_to_catalog_and_database_produces_same_report(
    spark, saved, tmp_path
):
    day_first_csv_path = saved(EXTRACT_CSV.replace("not a date", "31/1/2024"))

    def publish(target) -> dict:
        report = publish_warehouse(
            spark,
            day_first_csv_path,
            target,
            str(tmp_path),
            extra_date_formats=["d/M/yyyy"],
        )
        return {row[:2]: row[2:] for row in report.collect()}

    report = publish(tables.create_scratch_schema(spark))
    with embedded_database(spark) as settings:
        assert publish(settings) == report
    first_start_offset_days = (datetime(2024, 1, 1) - datetime(1900, 1, 1)).days
    assert len(report) == 57
    assert report[FLAT_EXPORT, "SubscriptionStartDate"] == (
        13,
        5,
        5,
        3,
        5 * first_start_offset_days + 31 + 31 + 30,
    )
    assert report["dim_instructor", "InstructorEmail"] == (
        3,
        2,
        1,
        1,
        len("kim@example.com"),
    )
    assert report["fact_subscription", "StartTimeID"] == (4, 5, 5, 3, 9)
    assert (
        load(spark, str(tmp_path), "charts")
        .filter("category = '2024-01'")
        .first()
        .subscriptions
        == 3
    )
