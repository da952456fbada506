"""Streaming job that enriches each progress update with the student's recent attendance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.attendance.records import ID_COLUMNS, name_links
from starmart.changes.updates import get_valid_updates
from starmart.functions.dates import days
from starmart.operators.intervals import merge_intervals
from starmart.operators.joins import lookup, filter_by_foreign_keys
from starmart.operators.ordering import max_before, add_running_aggregates, sum_before
from starmart.operators.projection import union_all
from starmart.plans.checkpoints import materialize
from starmart.plans.stages import run_concurrently
from starmart.sources.versions import KeyedTable
from starmart.streaming.check_ins import get_check_in_history, parse_check_ins
from starmart.streaming.job import EventHistory, StreamJob
from starmart.warehouse.columns import PROGRESS, zero_fill_measures


def with_recent_attendance(
    updates: DataFrame, check_ins: DataFrame, lookback_days: int
) -> DataFrame:
    """Add the distinct session count and latest check-in within each update's lookback window.

    A range join would pair each of a student's updates with each of their check-ins. Instead, both
    are unioned into one timeline, where a session stays active for `lookback_days` after a check-in.
    """
    point_intervals = check_ins.selectExpr(
        *ID_COLUMNS, "checked_in_at AS first", "checked_in_at AS last"
    )
    merged_intervals = merge_intervals(
        point_intervals, ID_COLUMNS, "first", "last", gap_days=lookback_days
    )
    # `turn` breaks ties between events with the same timestamp, making both window bounds inclusive.
    timeline = union_all(
        [
            check_ins.selectExpr("*", "checked_in_at AS at", "0 AS turn"),
            updates.selectExpr("*", "changed_at AS at", "1 AS turn"),
            merged_intervals.withColumn(
                "until", F.col("last") + days(lookback_days)
            ).selectExpr(
                *ID_COLUMNS, "stack(2, first, 0, 1, until, 2, -1) AS (at, turn, step)"
            ),
        ]
    )
    running_aggregates = add_running_aggregates(
        timeline,
        ["student_id"],
        ["at", "turn", "session_id", "update_id"],
        recent_sessions=sum_before(F.col("step")),
        last_seen=max_before(F.col("checked_in_at")),
    )
    return running_aggregates.filter("turn = 1").selectExpr(
        *updates.columns,
        "recent_sessions",
        "IF(recent_sessions > 0, last_seen, NULL) AS last_check_in",
    )


class UpdatesWithCheckIns(StreamJob):
    """Enrich updates that match a student with recent attendance, regardless of arrival order.

    The input stream is the union of raw updates and raw attendance returned by `both_streams`.
    """

    _UPDATE = f"update_id BIGINT, student_id BIGINT, {PROGRESS} DOUBLE"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        students: DataFrame,
        lookback_days: int = 14,
    ):
        super().__init__(spark, folder)
        self._links = materialize(name_links(students))
        self._lookback = lookback_days
        self._check_ins = get_check_in_history(spark, folder)
        self._updates = EventHistory(
            spark,
            f"{folder}/updates",
            f"{self._UPDATE}, changed_at TIMESTAMP_NTZ",
            "changed_at",
        )
        schema = f"{self._UPDATE}, recent_sessions BIGINT, last_check_in TIMESTAMP_NTZ"
        self._matches = KeyedTable(spark, f"{folder}/matches", schema, ["update_id"])

    @staticmethod
    def both_streams(updates: DataFrame, attendance: DataFrame) -> DataFrame:
        """Union the two streams so that a single checkpoint tracks both."""
        return union_all([updates, attendance])

    def apply(self, batch: DataFrame, version: int) -> None:
        new_updates, new_check_ins = run_concurrently(
            self.spark,
            lambda: self._updates.add(self._linked_updates(batch), version),
            lambda: self._check_ins.add(parse_check_ins(batch), version),
        )

        # A new check-in only affects the same student's updates whose lookback window includes it.
        offsets = range(self._lookback + 1)
        update_days = self._updates.days_of(new_updates) | {
            day + offset
            for day in self._check_ins.days_of(new_check_ins)
            for offset in offsets
        }
        new_events = union_all([new_updates, new_check_ins])
        updates = materialize(
            filter_by_foreign_keys(
                self._updates.on_days(update_days), student_id=new_events
            )
        )
        check_in_days = {
            day - offset for day in self._updates.days_of(updates) for offset in offsets
        }
        check_ins = materialize(
            filter_by_foreign_keys(
                self._check_ins.on_days(check_in_days), student_id=updates
            )
        )
        self._matches.replace(
            with_recent_attendance(updates, check_ins, self._lookback), version
        )

    def result(self) -> DataFrame:
        return self._matches.read()

    def _linked_updates(self, batch: DataFrame) -> DataFrame:
        updates = zero_fill_measures(get_valid_updates(batch.drop(*ID_COLUMNS))).filter(
            "NOT cancelled"
        )
        matched_updates = lookup(updates, self._links, ["student"], "inner")
        return materialize(
            matched_updates.select("update_id", "student_id", PROGRESS, "changed_at")
        )
