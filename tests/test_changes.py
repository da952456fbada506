"""Tests for merging update batches, including out-of-order delivery, replays and failure recovery."""

from datetime import date

import pytest

from starmart.changes import snapshots, students, subscriptions, updates
from starmart.definitions import definition
from starmart.sources.datasets import load, load_all
from tests.support import (
    assert_matches_sql,
    to_multiset,
    connect_duckdb,
    stopping_at_write,
)


@pytest.fixture
def raw_and_feed(spark, awkward_data):
    return load_all(spark, awkward_data, "raw_subscriptions", "subscription_updates")


def test_stale_updates_do_not_overwrite_newer_rows_or_undo_deletes(
    raw_and_feed, awkward_data, tmp_path
):
    raw_df, updates_df = raw_and_feed
    newer_df = updates_df.filter("month(changed_at) > 1")
    older_df = updates_df.filter("month(changed_at) = 1")
    with stopping_at_write("version=1"), pytest.raises(InterruptedError):
        subscriptions.upsert_subscriptions(raw_df, newer_df, str(tmp_path))
    for batch_df in (newer_df, older_df, older_df):
        current_df = subscriptions.upsert_subscriptions(raw_df, batch_df, str(tmp_path))
    sql = definition("current_subscriptions")
    assert_matches_sql(
        current_df.select(*connect_duckdb(awkward_data).sql(sql).columns),
        sql,
        awkward_data,
    )


def test_each_update_is_either_accepted_or_quarantined_unchanged(
    spark, raw_and_feed, tmp_path
):
    _, updates_df = raw_and_feed
    updates.quarantine(updates_df, str(tmp_path))
    accepted = to_multiset(load(spark, str(tmp_path), updates.ACCEPTED_TABLE))
    quarantined = to_multiset(
        load(spark, str(tmp_path), updates.QUARANTINE_TABLE).drop("faults")
    )
    assert accepted and quarantined
    assert accepted + quarantined == to_multiset(updates_df.distinct())


def test_snapshot_backfill_overwrites_only_target_month(raw_and_feed, tmp_path):
    _, updates_df = raw_and_feed
    corrected_df = updates_df.filter("student != 'Student 0'")
    before = to_multiset(snapshots.store_month_end_snapshots(updates_df, str(tmp_path)))
    after = to_multiset(
        snapshots.store_month_end_snapshots(
            corrected_df, str(tmp_path), month=date(2025, 2, 3)
        )
    )
    assert not after - before
    assert {(row[0], row[2]) for row in before - after} == {
        ("Student 0", date(2025, 2, 28))
    }
