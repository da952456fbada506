"""Tests for checkpoints, stages and versioned tables."""

from collections import Counter
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from starmart.plans.checkpoints import (
    Checkpoint,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)
from starmart.plans.stages import StageError, run_concurrently, stage
from starmart.sources.folders import OwnedFolder
from starmart.sources.versions import AppendTable, KeyedTable
from tests.support import (
    to_multiset,
    get_executed_plan,
    count_shuffled_rows,
    stopping_at_write,
)


def get_input_files(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = get_input_files(materialize(spark.range(3)))
    assert files and all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir")) for file in files
    )


def test_checkpoint_dir_defaults_to_temp_dir_only_in_local_mode():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
    session.sparkContext.master = "local[2]"
    get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once()


def test_scratch_scope_deletes_only_files_written_by_its_threads(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_files,) = run_concurrently(
            spark, lambda: get_input_files(materialize(spark.range(3)))
        )
    assert scoped_files and not any(file.exists() for file in scoped_files)
    assert unscoped_df.count() == 3


def test_advance_deletes_previous_checkpoint(spark):
    first = Checkpoint(spark.range(4), total=F.sum("id"))
    second = first.advance(first.rows.selectExpr("id * 2 AS id"))
    assert (first["total"], second["total"]) == (6, 12)
    assert not any(file.exists() for file in get_input_files(first.rows))


def test_owned_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))


def test_stage_error_reports_innermost_stage():
    with pytest.raises(StageError, match="stage 'inner' failed: no"), stage(
        "outer"
    ), stage("inner"):
        raise ValueError("no")


def get_input_dir_names(df) -> set[str]:
    return {file.parent.name for file in get_input_files(df)}


def test_keyed_table_adds_versions_idempotently_and_compacts(spark, tmp_path):
    schema = "key STRING, total BIGINT"
    table = KeyedTable(
        spark, str(tmp_path / "totals [new]"), schema, ["key"], compact_every=2
    )
    assert table.read().count() == 0
    for version, key in enumerate(["first", None, "third", None, "last"]):
        batch_df = spark.createDataFrame([(key, 1), ("all", 1)], schema)
        if version >= 3:
            with stopping_at_write(
                ["version=3", "spans/0-3"][version - 3]
            ), pytest.raises(InterruptedError):
                table.add(batch_df, version)
            assert table.next_version() == version
            table.add(batch_df, version)
        table.add(batch_df, version)
    assert to_multiset(table.read()) == Counter(
        [("first", 1), (None, 2), ("third", 1), ("last", 1), ("all", 5)]
    )
    assert to_multiset(table.read(before=2)) == Counter(
        [("first", 1), (None, 1), ("all", 2)]
    )
    assert get_input_dir_names(table.read()) == {"0-3", "version=4"}


def test_append_table_reads_history_from_compacted_directories(spark, tmp_path):
    table = AppendTable(
        spark, str(tmp_path), "id BIGINT, odd BIGINT", ["odd"], compact_every=2
    )
    for version in range(1, 8):
        table.append(
            spark.sql(f"SELECT {version}L AS id, {version % 2}L AS odd"), version
        )
    assert sorted(table.read().collect()) == [(n, n % 2) for n in range(1, 8)]
    assert sorted(table.read(before=4).collect()) == [(1, 1), (2, 0), (3, 1)]
    assert {file.parents[1].name for file in get_input_files(table.read())} == {
        "1-4",
        "5-6",
        "version=7",
    }


def test_small_batch_does_not_shuffle_stored_table(spark, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = KeyedTable(spark, str(tmp_path), "id BIGINT", ["id"])
    table.replace(spark.range(50_000))
    table.replace(spark.range(40_000, 90_000))
    batch_df = spark.range(89_998, 90_001)
    new_rows_df = AppendTable(spark, str(tmp_path), "id BIGINT").lacking(batch_df)
    for df, expected in (
        (table.read(touched=batch_df), [89_998, 89_999]),
        (new_rows_df, [90_000]),
    ):
        assert sorted(row.id for row in df.collect()) == expected
        assert count_shuffled_rows(df) < 10
        assert "GreaterThanOrEqual(id,89998)" in get_executed_plan(df)
