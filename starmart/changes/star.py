"""Incremental updates to a persisted star schema, preserving existing surrogate keys."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.changes.updates import RECENCY_COLUMNS, get_valid_updates
from starmart.operators.dimensions import (
    add_date_parts,
    distinct_first_seen,
    union_distinct_values,
)
from starmart.operators.joins import (
    join_dimension,
    lookup,
    lookup_surrogate_key,
    lookup_role_playing_keys,
    filter_by_keys,
)
from starmart.operators.ordering import latest, add_row_numbers
from starmart.operators.projection import union_all
from starmart.plans.checkpoints import Checkpoint, materialize, scratch_scope
from starmart.plans.stages import run_concurrently, stage
from starmart.sources.datasets import load
from starmart.sources.tables import Table
from starmart.sources.versions import AppendTable, KeyedTable
from starmart.warehouse.cleaning import impute_from_statistics
from starmart.warehouse.columns import (
    EXPERIENCE,
    INSTRUCTOR_COLUMNS,
    OFFERING_COLUMNS,
    PROFILE_COLUMNS,
    SUBSCRIPTION_KEY,
    zero_fill_measures,
)
from starmart.warehouse.jobs import (
    STATISTICS_TABLE,
    validate_keys,
    prepare_star,
    store_fill_statistics,
)
from starmart.warehouse.schema import (
    DIM_COURSE_OFFERING,
    DIM_INSTRUCTOR,
    DIM_STUDENT,
    DIM_TIME,
    FACT_SUBSCRIPTION,
)
from starmart.warehouse.star import TIME_KEYS, StarSchema


class StarStore:
    """The five star schema tables stored under a folder, seeded with one fact per extract row.

    Dimensions are append-only. Each fact also records its subscription key and source update. Cancelled
    subscriptions are kept as tombstones so that an older, late-arriving update can't restore them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._dimensions = {
            table: AppendTable(spark, f"{folder}/{table.name}", table.ddl)
            for table in (DIM_STUDENT, DIM_INSTRUCTOR, DIM_COURSE_OFFERING, DIM_TIME)
        }
        lineage_ddl = "student STRING, group_name STRING, update_id BIGINT, changed_at TIMESTAMP_NTZ, cancelled BOOLEAN"
        path = f"{folder}/{FACT_SUBSCRIPTION.name}"
        self._facts = KeyedTable(
            spark, path, f"{FACT_SUBSCRIPTION.ddl}, {lineage_ddl}", SUBSCRIPTION_KEY
        )

    def read(self) -> StarSchema:
        dimensions = {
            table.name: dim_table.read()
            for table, dim_table in self._dimensions.items()
        }
        return StarSchema(
            **dimensions, fact_subscription=self._facts.read().filter("NOT cancelled")
        )

    def seed(self, raw: DataFrame) -> None:
        """Write the extract's imputation statistics and star schema. No-op if already seeded."""
        if self._facts.next_version():
            return
        with scratch_scope(self._spark):
            star, _ = run_concurrently(
                self._spark,
                partial(prepare_star, raw, True),
                partial(store_fill_statistics, raw, self._folder),
            )
            facts = star.fact_subscription.selectExpr(
                "*",
                "bigint(NULL) AS update_id",
                "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
                "false AS cancelled",
            )
            for table, key_column in zip(
                (DIM_STUDENT, DIM_COURSE_OFFERING), SUBSCRIPTION_KEY
            ):
                facts = join_dimension(
                    facts,
                    star.by_table()[table].select(table.key, key_column),
                    table.key,
                )
            with stage("load"):
                for table, dim_table in self._dimensions.items():
                    dim_table.append(table.conform(star.by_table()[table]), version=0)
                self._facts.replace(facts, version=0)

    def apply(self, updates: DataFrame) -> None:
        """Replace each subscription's facts with its latest valid update, skipping stale updates.

        Facts are written last, in a single step, so a failed run is safe to retry.
        """
        with scratch_scope(self._spark):
            with stage("clean"):
                changes = Checkpoint(
                    self._news(updates), additions=F.count_if(~F.col("cancelled"))
                )
            with stage("dimensions"):
                keyed_updates = self._with_keys(changes.rows.filter("NOT cancelled"))
            with stage("facts"):
                # Tombstones carry the ID high-water mark, so IDs are never reused.
                max_id = (
                    self._facts.read().agg(F.max("subscription_id")).first()[0] or 0
                )
                new_facts = add_row_numbers(
                    keyed_updates, ["update_id"], "subscription_id", first=max_id + 1
                )
                tombstones = changes.rows.filter("cancelled").selectExpr(
                    "*", f"{max_id + changes['additions']}L subscription_id"
                )
            with stage("check keys"):
                star = self.read()
                unchanged_facts = lookup(
                    star.fact_subscription,
                    changes.rows.select(*SUBSCRIPTION_KEY),
                    SUBSCRIPTION_KEY,
                    "left_anti",
                )
                validate_keys(
                    star._replace(
                        fact_subscription=union_all([unchanged_facts, new_facts])
                    )
                )
            with stage("load"):
                self._facts.replace(union_all([new_facts, tombstones]))

    def _news(self, updates: DataFrame) -> DataFrame:
        """Return each subscription's latest valid update, if newer than its stored state.

        Missing values are imputed with the extract's statistics.
        """
        latest_updates = materialize(
            latest(
                get_valid_updates(updates).drop("received_at"),
                SUBSCRIPTION_KEY,
                RECENCY_COLUMNS,
            )
        )
        applied = self._facts.read(touched=latest_updates).filter(
            "update_id IS NOT NULL"
        )
        applied = applied.select(
            *SUBSCRIPTION_KEY, F.struct(*RECENCY_COLUMNS).alias("applied")
        )
        pending = lookup(
            latest_updates,
            applied,
            SUBSCRIPTION_KEY,
            "left_anti",
            F.col("applied") >= F.struct(*RECENCY_COLUMNS),
        )
        imputed = impute_from_statistics(
            zero_fill_measures(pending),
            load(self._spark, self._folder, STATISTICS_TABLE),
        )
        return imputed.withColumn(EXPERIENCE, F.round(EXPERIENCE).cast("int"))

    def _with_keys(self, df: DataFrame) -> DataFrame:
        """Append any missing dimension members, then add the five surrogate keys to `df`."""

        def get_or_create_keys(
            table: Table, source: DataFrame, attributes: Sequence[str]
        ) -> DataFrame:
            return self._extend(
                table,
                distinct_first_seen(source, attributes, "update_id"),
                ["update_id"],
            )

        def add_offering_keys() -> DataFrame:
            with_instructor_id = lookup_surrogate_key(
                df,
                get_or_create_keys(DIM_INSTRUCTOR, df, INSTRUCTOR_COLUMNS),
                INSTRUCTOR_COLUMNS,
                "instructor_id",
            )
            join_keys = [*OFFERING_COLUMNS, "instructor_id"]
            return lookup_surrogate_key(
                with_instructor_id,
                get_or_create_keys(DIM_COURSE_OFFERING, with_instructor_id, join_keys),
                join_keys,
                "course_offering_id",
            )

        dates = add_date_parts(
            union_distinct_values(df, list(TIME_KEYS), "update_id", "date"), "date"
        )
        with_offering_id, student_keys, time_keys = run_concurrently(
            self._spark,
            add_offering_keys,
            partial(get_or_create_keys, DIM_STUDENT, df, PROFILE_COLUMNS),
            partial(
                self._extend,
                DIM_TIME,
                dates.selectExpr("year", "* EXCEPT (year)"),
                ["column_no", "update_id"],
            ),
        )
        return lookup_role_playing_keys(
            lookup_surrogate_key(
                with_offering_id, student_keys, PROFILE_COLUMNS, "student_id"
            ),
            time_keys,
            "date",
            "time_id",
            TIME_KEYS,
        )

    def _extend(
        self, table: Table, members: DataFrame, order_by: Sequence[str]
    ) -> DataFrame:
        """Append the `members` missing from a dimension and return every member's lowest surrogate key.

        New keys are assigned in `order_by` order.
        """
        dimension = self._dimensions[table].read()
        members = materialize(members)
        attributes = members.drop(*order_by).columns
        existing = filter_by_keys(dimension, members.select(*attributes)).groupBy(
            *attributes
        )
        existing = materialize(existing.agg(F.min(table.key).alias(table.key)))
        max_key = dimension.agg(F.max(table.key)).first()[0] or 0
        new_members = add_row_numbers(
            lookup(members, existing, attributes, "left_anti"),
            order_by,
            table.key,
            first=max_key + 1,
        )
        return existing.unionByName(self._dimensions[table].append(new_members))


def update_star(raw: DataFrame, updates: DataFrame, folder: str) -> DataFrame:
    """Apply a batch of updates to the star schema in `folder`, seeding it from the extract if needed.

    Returns every fact with its offering's instructor ID and its source update ID, if any.
    """
    store = StarStore(raw.sparkSession, folder)
    store.seed(raw)
    store.apply(updates)
    star = store.read()
    offering_instructors = star.dim_course_offering.select(
        "course_offering_id", "instructor_id"
    )
    facts = join_dimension(
        star.fact_subscription, offering_instructors, "course_offering_id"
    )
    return facts.select(*FACT_SUBSCRIPTION.columns, "instructor_id", "update_id")
