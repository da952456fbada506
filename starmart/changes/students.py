"""Incremental loads of the student dimension and SCD Type 2 profile history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.changes.updates import get_valid_updates
from starmart.operators.dimensions import distinct_first_seen
from starmart.operators.joins import lookup
from starmart.operators.ordering import (
    latest,
    min_after,
    add_row_numbers,
    previous_row,
    add_running_aggregates,
    sum_before,
)
from starmart.plans.checkpoints import scratch_scope
from starmart.sources.datasets import load, store
from starmart.sources.versions import AppendTable
from starmart.warehouse.cleaning import impute_from_statistics
from starmart.warehouse.columns import EXPERIENCE, PROFILE_COLUMNS, parse_extract
from starmart.warehouse.jobs import STATISTICS_TABLE, store_fill_statistics
from starmart.warehouse.schema import DIM_STUDENT
from starmart.warehouse.star import dim_student


class StudentDimension:
    """A persisted, append-only student dimension with stable surrogate keys."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._table = AppendTable(
            spark, f"{folder}/dim_student", f"{DIM_STUDENT.ddl}, added BOOLEAN"
        )

    def seed(self, raw: DataFrame) -> None:
        """Write the extract's imputation statistics and student dimension. No-op if already seeded."""
        if not self._table.next_version():
            imputed = impute_from_statistics(
                parse_extract(raw), store_fill_statistics(raw, self._folder)
            )
            profiles = DIM_STUDENT.conform(dim_student(imputed))
            self._table.append(profiles.withColumn("added", F.lit(False)))

    def extend(self, updates: DataFrame) -> None:
        """Append new profiles from raw updates, imputing missing values with the extract's statistics."""
        statistics = load(self._spark, self._folder, STATISTICS_TABLE)
        imputed = impute_from_statistics(
            get_valid_updates(updates).filter("NOT cancelled"), statistics
        )
        conformed = imputed.withColumn(EXPERIENCE, F.round(EXPERIENCE).cast("int"))
        dimension = self.read()
        new_profiles = lookup(
            distinct_first_seen(conformed, PROFILE_COLUMNS, "update_id"),
            dimension,
            PROFILE_COLUMNS,
            "left_anti",
        )
        max_key = dimension.agg(F.max("student_id")).first()[0] or 0
        keyed_profiles = add_row_numbers(
            new_profiles, ["update_id"], "student_id", first=max_key + 1
        )
        self._table.append(keyed_profiles.withColumn("added", F.lit(True)))

    def read(self) -> DataFrame:
        return self._table.read()


def extend_dim_student(raw: DataFrame, updates: DataFrame, folder: str) -> DataFrame:
    """Seed the dimension in `folder` if needed, append new profiles, and return the full dimension."""
    students = StudentDimension(raw.sparkSession, folder)
    with scratch_scope(raw.sparkSession):
        students.seed(raw)
        students.extend(updates)
    return students.read()


def profile_history(updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each student's industry and experience, with no gaps or overlaps."""
    tracked_columns = ["industry", EXPERIENCE]
    active_updates = get_valid_updates(updates).filter("NOT cancelled")
    deduplicated = latest(
        active_updates.select("student", "changed_at", "update_id", *tracked_columns),
        ["student", "changed_at"],
        ["update_id"],
    )
    is_unchanged = " AND ".join(
        f"{name} <=> earlier.{name}" for name in tracked_columns
    )
    version_starts = (
        add_running_aggregates(
            deduplicated,
            ["student"],
            ["changed_at"],
            earlier=previous_row(*tracked_columns),
        )
        .filter(f"earlier IS NULL OR NOT ({is_unchanged})")
        .select("student", *tracked_columns, F.col("changed_at").alias("valid_from"))
    )
    versions = add_running_aggregates(
        version_starts,
        ["student"],
        ["valid_from"],
        older=sum_before(F.lit(1)),
        valid_to=min_after(F.col("valid_from")),
    )
    version_no = (F.col("older") + 1).cast("int").alias("version_no")
    return versions.select(
        "student", version_no, *tracked_columns, "valid_from", "valid_to"
    )


def store_profile_history(updates: DataFrame, folder: str) -> DataFrame:
    """Rebuild the stored history from all updates, and return it."""
    with scratch_scope(updates.sparkSession):
        return store(profile_history(updates), folder, "student_profile_history")
