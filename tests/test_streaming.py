"""Tests for streaming jobs with out-of-order and duplicate input, and recovery from a mid-stream failure."""

import os
import random
from collections import defaultdict
from datetime import datetime
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starmart.attendance.records import ATTENDANCE_SCHEMA, load_attendance_tables
from starmart.changes.updates import UPDATES_SCHEMA
from starmart.definitions import definition, expand_sql_dependencies
from starmart.rosters.files import FILES_SCHEMA
from starmart.sources.datasets import load
from starmart.sources.versions import KeyedTable
from starmart.streaming.check_ins import (
    AttendedEdges,
    DailyModuleAttendance,
    AttendanceStreaks,
)
from starmart.streaming.job import read_file_stream
from starmart.streaming.matches import UpdatesWithCheckIns
from starmart.streaming.rosters import RosterTotals
from starmart.streaming.updates import CountryKpis, SubscriptionState
from starmart.warehouse.columns import COLUMNS, PROGRESS
from tests.brute_force import parse_roster
from tests.support import (
    assert_matches_sql,
    assert_same_table,
    to_multiset,
    connect_duckdb,
    run_reference_sql,
    stopping_at_write,
)


@pytest.fixture
def arriving(spark, awkward_data, tmp_path):
    """Return a factory that streams a table as three randomly split files; the last also duplicates earlier rows."""

    def create_stream(table_name: str, schema: str):
        rows = pq.read_table(Path(awkward_data) / f"{table_name}.parquet")
        order = random.Random(table_name).sample(range(len(rows)), len(rows))
        input_dir = tmp_path / "inbox" / table_name
        input_dir.mkdir(parents=True)
        for file_no, indices in enumerate(
            [order[0::3], order[1::3], order[2::3] + order[: len(order) // 4]]
        ):
            pq.write_table(rows.take(indices), input_dir / f"{file_no}.parquet")
            os.utime(input_dir / f"{file_no}.parquet", (file_no + 1, file_no + 1))
        return read_file_stream(spark, str(input_dir), schema, files_per_batch=1)

    return create_stream


@pytest.fixture
def check_ins(arriving):
    return arriving("attendance", ATTENDANCE_SCHEMA)


@pytest.fixture
def updates(arriving):
    return arriving("subscription_updates", UPDATES_SCHEMA)


def stop_and_resume(job, stream, last_table: str):
    """Fail the second batch's final write, after all its other tables are written, then resume the job."""
    with stopping_at_write(f"/{last_table}/version=2"):
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job.catch_up(stream)
    assert job.result().count() > 0
    return job.catch_up(stream)


def test_attended_edges(spark, awkward_data, tmp_path, check_ins):
    students, sessions, _ = load_attendance_tables(spark, awkward_data)
    edges = stop_and_resume(
        AttendedEdges(spark, str(tmp_path), students, sessions), check_ins, "edges"
    )
    assert_matches_sql(edges, definition("edge_check_in_spans"), awkward_data)


def test_daily_module_attendance(spark, awkward_data, tmp_path, check_ins):
    _, sessions, _ = load_attendance_tables(spark, awkward_data)
    counts = stop_and_resume(
        DailyModuleAttendance(spark, str(tmp_path), sessions), check_ins, "counts"
    )
    assert_matches_sql(counts, definition("daily_module_attendance"), awkward_data)


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 1 << 20], ids=["large batches", "small batches"]
)
def test_daily_counts_handle_empty_invalid_and_replayed_batches(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("starmart.operators.joins._BROADCAST_BYTES", broadcast_bytes)
    monday = datetime(2025, 3, 3, 9)
    tuesday = datetime(2025, 3, 4, 9)
    # The check-ins are synthetic, including the unparseable IDs.
    initial_rows = [
        ("1", "10", monday),
        ("1", "10", monday),
        ("2", "99", monday),
        ("2", "10", tuesday),
    ]
    invalid_rows = [(None, "10", monday), ("1", "x", monday), ("1", "10", None)]
    late_rows = [
        (" 1 ", "10.0", monday),
        ("1", "10", monday.replace(hour=10)),
        ("3", "10", monday),
        ("3", "10", monday),
    ]
    modules = [(10, "SQL"), (10, "SQL"), (10, None), (None, "Web")]
    job = DailyModuleAttendance(
        spark,
        str(tmp_path),
        spark.createDataFrame(modules, ["session_id", "module_name"]),
    )
    for version, batch in enumerate(
        [initial_rows, [], invalid_rows, initial_rows, late_rows + invalid_rows],
        start=1,
    ):
        job.apply(
            spark.createDataFrame([(*row, None) for row in batch], ATTENDANCE_SCHEMA),
            version,
        )
    expected = [(monday.date(), 3, 2), (tuesday.date(), 1, 1)]
    assert to_multiset(job.result()) == {
        (day, module, *counts): 1
        for day, *counts in expected
        for module in ("SQL", None)
    }


def test_attendance_streaks(spark, awkward_data, tmp_path, check_ins):
    streaks = stop_and_resume(
        AttendanceStreaks(spark, str(tmp_path)), check_ins, "spells"
    )
    assert_matches_sql(streaks, definition("study_spells"), awkward_data)


def test_subscription_state(spark, awkward_data, tmp_path, updates):
    states = stop_and_resume(SubscriptionState(spark, str(tmp_path)), updates, "states")
    assert_matches_sql(states, definition("subscription_states"), awkward_data)


def test_country_kpis(spark, awkward_data, tmp_path, updates):
    job = CountryKpis(spark, str(tmp_path))
    raw = load(spark, awkward_data, "raw_subscriptions")
    job.seed(raw)
    initial_counts = run_reference_sql(
        "SELECT country, count(*) FROM extract_states GROUP BY 1", awkward_data
    )
    assert {row[:2] for row in job.result().collect()} == set(initial_counts)
    stop_and_resume(job, updates, "totals")
    job.seed(raw)
    assert_matches_sql(job.result(), definition("country_kpis"), awkward_data)


def test_extreme_progress_is_aggregated_and_retracted_without_precision_loss(
    spark, tmp_path
):
    def make_update(update_id: int, student: str, progress: str):
        fields = {
            "update_id": update_id,
            "student": student,
            "group_name": "G",
            PROGRESS: progress,
        }
        return spark.createDataFrame(
            [fields | {"changed_at": datetime(2025, 1, update_id)}], UPDATES_SCHEMA
        )

    job = CountryKpis(spark, str(tmp_path))
    job.apply(
        make_update(1, "Ana", "10%").union(make_update(2, "Bo", "1" + "0" * 42)),
        version=1,
    )
    assert job.result().first().mean_progress == pytest.approx(5e39)
    job.apply(make_update(3, "Bo", "30%"), version=2)
    assert job.result().collect() == [(None, 2, 0.2, 0.0)]


def test_batch_reads_each_state_table_once(spark, awkward_data, tmp_path):
    job = CountryKpis(spark, str(tmp_path))
    job.seed(load(spark, awkward_data, "raw_subscriptions"))
    with mock.patch.object(
        KeyedTable, "read", autospec=True, side_effect=KeyedTable.read
    ) as mock_read:
        job.apply(load(spark, awkward_data, "subscription_updates"), version=1)
    assert [Path(call.args[0].path).name for call in mock_read.call_args_list] == [
        "subscriptions",
        "totals",
    ]


def test_late_check_in_merges_streaks_when_both_gaps_are_exactly_two_weeks(
    spark, tmp_path
):
    def make_check_ins(*days: int):
        rows = [("1", "2", datetime(2025, 3, day), None) for day in days]
        return spark.createDataFrame(rows, ATTENDANCE_SCHEMA)

    job = AttendanceStreaks(spark, str(tmp_path))
    job.apply(make_check_ins(1, 29), version=1)
    assert job.result().count() == 2
    job.apply(make_check_ins(15, 29), version=2)
    assert job.result().collect() == [
        (1, datetime(2025, 3, 1), datetime(2025, 3, 29), 3)
    ]


def test_updates_with_check_ins(
    spark, awkward_data, tmp_path, updates, check_ins, many_partitions
):
    students, _, _ = load_attendance_tables(spark, awkward_data)
    job = UpdatesWithCheckIns(spark, str(tmp_path), students)
    matches = stop_and_resume(job, job.both_streams(updates, check_ins), "matches")
    assert_matches_sql(matches, definition("updates_with_check_ins"), awkward_data)


def compute_expected_roster_totals(data_dir: str) -> pa.Table:
    """Compute expected totals by parsing rosters with Python's CSV reader and querying them as the extract."""
    columns = defaultdict(list)
    for file_no, (content,) in enumerate(
        run_reference_sql(
            "SELECT DISTINCT file_bytes FROM subscription_files", data_dir
        )
    ):
        for record in parse_roster(content)[2]:
            for name, value in zip(["row_no", *COLUMNS], [file_no, *record]):
                columns[name].append(value)
    connection = connect_duckdb(data_dir)
    connection.register("raw_subscriptions", pa.table(columns))
    totals_sql = """
        SELECT country, track_name, count(*) AS record_count, count(DISTINCT row_no) AS file_count,
               sum(subscription_has_diploma)::BIGINT AS diplomas, avg(subscription_progress) AS mean_progress
        FROM measured_extract GROUP BY ALL"""
    return connection.sql(expand_sql_dependencies(totals_sql)).to_arrow_table()


def test_roster_totals(spark, awkward_data, tmp_path, arriving):
    job = RosterTotals(spark, str(tmp_path))
    totals = stop_and_resume(
        job, arriving("subscription_files", FILES_SCHEMA), "totals"
    ).toArrow()
    assert_same_table(totals, compute_expected_roster_totals(awkward_data))
    assert job.records.read().count() == sum(totals["record_count"].to_pylist())
    file_rows = job.files.read().collect()
    assert len(file_rows) == len(
        run_reference_sql("SELECT file_id FROM subscription_files", awkward_data)
    )
    assert {
        (row.accepted, bool(row.missing_required + row.missing_other))
        for row in file_rows
    } == {
        (True, False),
        (False, True),
    }
