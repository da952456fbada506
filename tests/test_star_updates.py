"""Tests for incremental star schema updates: failure recovery, replay and late-arriving batches."""

import pytest

from starmart.changes.star import StarStore, update_star
from starmart.definitions import definition
from starmart.plans.stages import StageError
from starmart.sources.datasets import load_all
from tests.support import assert_matches_sql, to_multiset, stopping_at_write


def test_interrupted_update_resumes_and_replay_is_idempotent(
    spark, awkward_data, tmp_path
):
    raw, updates = load_all(
        spark, awkward_data, "raw_subscriptions", "subscription_updates"
    )
    with stopping_at_write("fact_subscription/version=1"), pytest.raises(
        StageError, match="'load'"
    ):
        update_star(raw, updates, str(tmp_path))
    assert_matches_sql(
        update_star(raw.limit(0), updates, str(tmp_path)),
        definition("updated_facts"),
        awkward_data,
    )

    store = StarStore(spark, str(tmp_path))
    before_replay = [to_multiset(table) for table in store.read()]
    store.apply(updates.filter("update_id % 3 != 0"))
    assert [to_multiset(table) for table in store.read()] == before_replay
