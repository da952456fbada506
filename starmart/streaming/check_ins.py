"""Streaming jobs over raw attendance rows. Their reference tables must already be parsed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.attendance.records import (
    CHECK_IN_COLUMNS,
    ID_COLUMNS,
    select_non_null,
    select_distinct_non_null,
    distinct_session_modules,
    parse,
    with_modules,
)
from starmart.functions.dates import day_of
from starmart.operators.intervals import merge_intervals
from starmart.operators.joins import filter_by_foreign_keys
from starmart.plans.checkpoints import materialize
from starmart.plans.partitions import hint_hash_join
from starmart.sources.versions import KeyedTable
from starmart.streaming.job import EventHistory, StreamJob

_BROADCAST_IDS = 2_000_000


def get_check_in_history(spark: SparkSession, folder: str) -> EventHistory:
    schema = "student_id BIGINT, session_id BIGINT, checked_in_at TIMESTAMP_NTZ"
    return EventHistory(spark, f"{folder}/check_ins", schema, "checked_in_at")


def parse_check_ins(batch: DataFrame) -> DataFrame:
    return select_non_null(parse(batch), *CHECK_IN_COLUMNS)


class AttendedEdges(StreamJob):
    """Maintain the graph's ATTENDED edges, each with its first and last check-in time."""

    def __init__(
        self, spark: SparkSession, folder: str, students: DataFrame, sessions: DataFrame
    ):
        super().__init__(spark, folder)
        self._listings = {
            key: materialize(select_distinct_non_null(df, key))
            for key, df in zip(ID_COLUMNS, (students, sessions))
        }
        schema = (
            "student_id BIGINT, session_id BIGINT, "
            "first_check_in TIMESTAMP_NTZ, last_check_in TIMESTAMP_NTZ"
        )
        self._edges = KeyedTable(spark, f"{folder}/edges", schema, ID_COLUMNS)

    def apply(self, batch: DataFrame, version: int) -> None:
        edge_updates = parse(batch).selectExpr(
            *ID_COLUMNS,
            "checked_in_at AS first_check_in",
            "checked_in_at AS last_check_in",
        )
        self._edges.merge(self._between_listed(edge_updates), self._spanning, version)

    def result(self) -> DataFrame:
        return self._edges.read()

    def _between_listed(self, df: DataFrame) -> DataFrame:
        """Keep rows with known student and session IDs. Only IDs are shuffled, unless too many are unmatched."""
        valid_df = df.dropna(subset=list(ID_COLUMNS))
        for key, known_ids in self._listings.items():
            unmatched_ids = materialize(
                df.select(key).distinct().join(known_ids, key, "left_anti")
            )
            if unmatched_ids.count() <= _BROADCAST_IDS:
                valid_df = valid_df.join(F.broadcast(unmatched_ids), key, "left_anti")
            else:
                valid_df = materialize(
                    filter_by_foreign_keys(valid_df, **{key: known_ids})
                )
        return valid_df

    @staticmethod
    def _spanning(edges: DataFrame) -> DataFrame:
        return edges.groupBy(*ID_COLUMNS).agg(
            F.min("first_check_in").alias("first_check_in"),
            F.max("last_check_in").alias("last_check_in"),
        )


class DailyModuleAttendance(StreamJob):
    """Count check-ins and distinct students per day and module, recomputing days with late-arriving data."""

    def __init__(self, spark: SparkSession, folder: str, sessions: DataFrame):
        super().__init__(spark, folder)
        modules = materialize(distinct_session_modules(sessions))
        self._modules = hint_hash_join(modules, modules.count())
        self._history = get_check_in_history(spark, folder)
        schema = "check_in_day DATE, module_name STRING, check_ins BIGINT, unique_students BIGINT"
        self._counts = KeyedTable(
            spark, f"{folder}/counts", schema, ["check_in_day", "module_name"]
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        new_check_ins = self._history.add(parse_check_ins(batch), version)
        counts = (
            with_modules(
                self._history.on_days(self._history.days_of(new_check_ins)),
                self._modules,
                prepared=True,
            )
            .groupBy(day_of("checked_in_at").alias("check_in_day"), "module_name")
            .agg(
                F.count("*").alias("check_ins"),
                F.count_distinct("student_id").alias("unique_students"),
            )
        )
        self._counts.replace(counts, version)

    def result(self) -> DataFrame:
        return self._counts.read()


class AttendanceStreaks(StreamJob):
    """Sessionize each student's check-ins into streaks separated by gaps of more than `pause_days`.

    Each new check-in is a zero-length interval that is merged with the stored streaks and may bridge two.
    """

    def __init__(self, spark: SparkSession, folder: str, pause_days: int = 14):
        super().__init__(spark, folder)
        self._pause_days = pause_days
        self._history = get_check_in_history(spark, folder)
        schema = "student_id BIGINT, spell_start TIMESTAMP_NTZ, spell_end TIMESTAMP_NTZ, check_ins BIGINT"
        self._spells = KeyedTable(spark, f"{folder}/spells", schema, ["student_id"])

    def apply(self, batch: DataFrame, version: int) -> None:
        new_intervals = self._history.add(parse_check_ins(batch), version).selectExpr(
            "student_id",
            "checked_in_at AS spell_start",
            "checked_in_at AS spell_end",
            "1L AS check_ins",
        )
        self._spells.merge(new_intervals, self._chained, version)

    def result(self) -> DataFrame:
        return self._spells.read()

    def _chained(self, intervals: DataFrame) -> DataFrame:
        return merge_intervals(
            intervals,
            ["student_id"],
            "spell_start",
            "spell_end",
            self._pause_days,
            sums=["check_ins"],
        )
