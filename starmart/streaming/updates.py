"""Streaming jobs that process raw subscription updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.changes.subscriptions import SubscriptionStore
from starmart.changes.updates import RECENCY_COLUMNS, get_valid_updates
from starmart.operators.ordering import latest
from starmart.plans.checkpoints import materialize
from starmart.sources.versions import KeyedTable
from starmart.streaming.job import EventHistory, StreamJob
from starmart.warehouse.columns import (
    HAS_DIPLOMA,
    MEASURES,
    PROGRESS,
    SUBSCRIPTION_KEY,
    zero_fill_measures,
)


class SubscriptionState(StreamJob):
    """Track the latest state and update count of every updated subscription."""

    _UPDATE = (
        "student STRING, group_name STRING, update_id BIGINT, changed_at TIMESTAMP_NTZ, "
        f"{PROGRESS} DOUBLE, {HAS_DIPLOMA} INT, cancelled BOOLEAN"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._history = EventHistory(
            spark, f"{folder}/updates", self._UPDATE, "changed_at"
        )
        schema = f"{self._UPDATE}, update_count BIGINT"
        self._states = KeyedTable(spark, f"{folder}/states", schema, SUBSCRIPTION_KEY)

    def apply(self, batch: DataFrame, version: int) -> None:
        updates = zero_fill_measures(get_valid_updates(batch))
        events = materialize(
            updates.select(*SUBSCRIPTION_KEY, *RECENCY_COLUMNS, *MEASURES, "cancelled")
        )
        self._states.merge(
            self._history.add(events, version).selectExpr("*", "1L AS update_count"),
            lambda df: latest(
                df,
                SUBSCRIPTION_KEY,
                RECENCY_COLUMNS,
                update_count=F.sum("update_count"),
            ),
            version,
        )

    def result(self) -> DataFrame:
        return self._states.read().filter("NOT cancelled").drop("cancelled")


class CountryKpis(StreamJob):
    """Maintain subscription count, mean progress and diploma rate per country, seeded from an extract.

    Each batch retracts its subscriptions' previous contributions and adds their new ones. Progress
    is summed as a decimal so that retractions leave no rounding error. Extreme values are summed
    separately so that they can't overflow the decimal and block the stream.
    """

    _DECIMAL = "DECIMAL(38, 15)"
    _FITS = f"abs({PROGRESS}) < 1e9"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._subscriptions = SubscriptionStore(spark, folder)
        schema = (
            "country STRING, subscriptions BIGINT, "
            f"progress {self._DECIMAL}, outsized_progress DOUBLE, diplomas BIGINT"
        )
        self._totals = KeyedTable(spark, f"{folder}/totals", schema, ["country"])

    def seed(self, raw: DataFrame) -> None:
        """Initialize subscriptions and totals from the extract, unless already seeded."""
        self._subscriptions.seed(raw)
        self._totals.add(
            self._counted(self._subscriptions.current(before=1), "+"), version=0
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        old_state, new_state = self._subscriptions.merge(
            get_valid_updates(batch), version
        )
        self._totals.add(
            self._counted(old_state, "-").union(self._counted(new_state, "+")), version
        )

    def result(self) -> DataFrame:
        return (
            self._totals.read()
            .filter("subscriptions > 0")
            .selectExpr(
                "country",
                "subscriptions",
                "(double(progress) + outsized_progress) / subscriptions AS mean_progress",
                "diplomas / subscriptions AS diploma_rate",
            )
        )

    def _counted(self, subscriptions: DataFrame, sign: str) -> DataFrame:
        return subscriptions.selectExpr(
            "country",
            f"{sign}1L AS subscriptions",
            f"CAST(IF({self._FITS}, {sign}{PROGRESS}, 0) AS {self._DECIMAL}) AS progress",
            f"IF({self._FITS}, 0, {sign}{PROGRESS}) AS outsized_progress",
            f"bigint({sign}{HAS_DIPLOMA}) AS diplomas",
        )
