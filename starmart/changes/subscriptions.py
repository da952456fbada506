"""The current-state subscription table, maintained by upserting updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.changes.updates import RECENCY_COLUMNS, extract_states, get_valid_updates
from starmart.operators.ordering import latest
from starmart.plans.checkpoints import materialize, scratch_scope
from starmart.sources.versions import KeyedTable
from starmart.warehouse.columns import (
    SUBSCRIPTION_KEY,
    TYPED_SCHEMA,
    zero_fill_measures,
)


class SubscriptionStore:
    """A table with one row per subscription, including the last update applied to it.

    Cancelled subscriptions are kept as tombstones so that an older, late-arriving update can't restore them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{TYPED_SCHEMA}, update_id BIGINT, changed_at TIMESTAMP_NTZ, cancelled BOOLEAN"
        self._table = KeyedTable(
            spark, f"{folder}/subscriptions", schema, SUBSCRIPTION_KEY
        )

    def seed(self, raw: DataFrame) -> None:
        """Write the extract's subscriptions as version 0. No-op if already seeded."""
        default_metadata = {
            "update_id": F.lit(None).cast("bigint"),
            "changed_at": F.lit(None).cast("timestamp_ntz"),
            "cancelled": F.lit(False),
        }
        self._table.replace(
            extract_states(raw).withColumns(default_metadata), version=0
        )

    def merge(
        self, updates: DataFrame, version: int | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Upsert the output of `get_valid_updates` and return the affected active rows before and after.

        The merge is idempotent and independent of update order. The table is read once.
        """
        version = self._table.next_version() if version is None else version
        updates = materialize(updates.select(*self._table.columns))
        existing = materialize(self._table.read(before=version, touched=updates))
        merged = self._table.replace(
            latest(existing.union(updates), SUBSCRIPTION_KEY, RECENCY_COLUMNS), version
        )
        return _active_subscriptions(existing), _active_subscriptions(merged)

    def current(self, before: int | None = None) -> DataFrame:
        """Return the non-cancelled subscriptions, optionally as they were prior to version `before`."""
        return _active_subscriptions(self._table.read(before))


def _active_subscriptions(subscriptions: DataFrame) -> DataFrame:
    return zero_fill_measures(subscriptions.filter("NOT cancelled").drop("cancelled"))


def upsert_subscriptions(raw: DataFrame, updates: DataFrame, folder: str) -> DataFrame:
    """Seed the table in `folder` if needed, upsert the updates, and return the active subscriptions."""
    subscriptions = SubscriptionStore(raw.sparkSession, folder)
    with scratch_scope(raw.sparkSession):
        subscriptions.seed(raw)
        subscriptions.merge(get_valid_updates(updates))
    return subscriptions.current()
