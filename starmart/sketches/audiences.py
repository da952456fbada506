"""Approximate distinct student counts from HyperLogLog sketches, which can be stored and merged."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.attendance.records import CHECK_IN_COLUMNS, select_non_null, with_modules
from starmart.functions.dates import day_of
from starmart.plans.checkpoints import materialize
from starmart.sources.versions import KeyedTable

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
HLL_LG_CONFIG_K = 14


def _student_sketch() -> Column:
    return F.hll_sketch_agg("student_id", HLL_LG_CONFIG_K).alias("sketch")


def _estimate_distinct_students(sketches: Column) -> Column:
    """Return an aggregate that estimates the distinct student count across all `sketches`."""
    union = F.hll_union_agg(sketches)
    # Force a merge: the estimate of an unmerged sketch depends on the order of its input.
    return F.hll_sketch_estimate(F.hll_union(union, union))


class ModuleAudienceSketches:
    """Persisted HyperLogLog sketches of student ids, one per module and year."""

    _KEYS = ("module_name", "check_in_year")

    def __init__(self, spark: SparkSession, base_dir: str):
        schema = "module_name STRING, check_in_year INT, sketch BINARY"
        self._table = KeyedTable(
            spark, f"{base_dir}/module_audiences", schema, self._KEYS
        )

    def extend(self, sessions: DataFrame, attendance: DataFrame) -> None:
        """Merge a parsed attendance batch into the sketches. Students already counted have no effect."""
        sketches = (
            with_modules(select_non_null(attendance, *CHECK_IN_COLUMNS), sessions)
            .groupBy("module_name", F.year("checked_in_at").alias("check_in_year"))
            .agg(_student_sketch())
        )
        self._table.merge(
            materialize(sketches),
            lambda df: df.groupBy(*self._KEYS).agg(
                F.hll_union_agg("sketch").alias("sketch")
            ),
        )

    def estimates(self) -> DataFrame:
        """Estimate distinct students per module and year. Rows with a null year cover all years."""
        return (
            self._table.read()
            .groupingSets([self._KEYS, ["module_name"]], *self._KEYS)
            .agg(_estimate_distinct_students(F.col("sketch")).alias("approx_students"))
        )


def estimate_rolling_reach(
    attendance: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct students over the trailing windows that end on each calendar day.

    Attendance is read once to build one sketch per day. Each window only merges those sketches.
    """
    daily_sketches = materialize(
        select_non_null(attendance, "student_id", "checked_in_at")
        .groupBy(day_of("checked_in_at").alias("day"))
        .agg(_student_sketch())
    )
    calendar = daily_sketches.agg(
        F.explode(F.sequence(F.min("day"), F.max("day"))).alias("reach_day")
    )
    window_sketches = {
        days: F.when(F.col("age") < days, F.col("sketch")) for days in window_days
    }
    reach = (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy((F.col("day") + F.col("age")).alias("reach_day"))
        .agg(
            *(
                _estimate_distinct_students(window_sketches[days]).alias(
                    f"students_{days}d"
                )
                for days in window_days
            )
        )
    )
    return calendar.join(reach, "reach_day", "left").fillna(0)
