"""Tests for the CLI, run in-process with the shared test SparkSession."""

import shutil
from datetime import date

from starmart.cli import main
from starmart.definitions import definition
from starmart.graph.jobs import GraphStore
from starmart.sources.datasets import load
from starmart.streaming.updates import CountryKpis
from tests.handmade import EXTRACT_CSV, CSV_BY_TABLE
from tests.support import assert_matches_sql


def run(command: str) -> int:
    return main(command.split())


def test_query_writes_table_named_after_query(spark, awkward_data, tmp_path):
    assert run(f"query top_students --data {awkward_data} --store-in {tmp_path}") == 0
    assert_matches_sql(
        load(spark, str(tmp_path), "top_students"),
        definition("top_students"),
        awkward_data,
    )


def test_failure_reports_stage_and_returns_nonzero_exit_code(spark, tmp_path, capsys):
    assert run(f"refresh-star --csv {tmp_path}/absent.csv --schema unused") == 1
    assert "stage 'extract' failed" in capsys.readouterr().err


def test_refresh_dashboard_builds_exportable_star_schema(spark, tmp_path, capsys):
    (tmp_path / "extract.csv").write_text(
        EXTRACT_CSV.replace("not a date", "24.12.2023"), encoding="utf-8"
    )
    target_args = f"--schema school --out {tmp_path}"
    assert (
        run(
            f"refresh-dashboard --csv {tmp_path}/extract.csv {target_args} --date-format dd.MM.yyyy"
        )
        == 0
    )
    assert (
        load(spark, str(tmp_path), "charts")
        .filter("category = '2023-12'")
        .first()
        .subscriptions
        == 1
    )
    assert (
        load(spark, str(tmp_path), "charts")
        .filter("chart = 'total'")
        .first()
        .subscriptions
        == 5
    )
    assert run(f"export-tables {target_args} --dashboard-headers") == 0
    assert (
        next(tmp_path.glob("dim_time/*.csv"))
        .read_text()
        .startswith("TimeID,Date,Year,Month,Day\n")
    )
    assert "fact_subscription" in capsys.readouterr().out


def test_apply_updates_writes_student_profile_history(spark, awkward_data, tmp_path):
    assert run(f"apply-updates --data {awkward_data} --out {tmp_path}") == 0
    history_df = load(spark, str(tmp_path), "student_profile_history")
    assert_matches_sql(history_df, definition("student_profile_history"), awkward_data)


def test_attendance_load_merge_and_query_commands(spark, tmp_path):
    for name, text in (
        CSV_BY_TABLE | {"later": "session_id,student_id\n11,3\n"}
    ).items():
        (tmp_path / f"{name}.csv").write_text(text)
    csv_args = " ".join(f"--{name} {tmp_path}/{name}.csv" for name in CSV_BY_TABLE)
    assert run(f"load-graph {csv_args} --out {tmp_path}") == 0
    assert (
        run(f"merge-attendance --attendance {tmp_path}/later.csv --out {tmp_path}") == 0
    )
    assert GraphStore(spark, str(tmp_path)).edges.read().dropna().select(
        "src", "dst"
    ).collect() == [("3", "11")]
    assert run(f"ask {csv_args} --student Alice --out {tmp_path}") == 0
    answers = load(spark, str(tmp_path), "attendance_answers").collect()
    assert sorted(
        tuple(value for value in row if value is not None)
        for row in answers
        if row.question != 4
    ) == [
        *[(1, 10, date(2024, 1, 1))] * 2,
        (1, 11),
        (2, "Alice", 3),
        (2, "Bob", 1),
        (2, "Cleo", 1),
        (3, 10, 3),
        (3, 11, 1),
        (5, 3, "Cleo"),
    ]
    assert {row.module_name: row.total for row in answers if row.question == 4} == {
        "NA": 2,
        None: 1,
    }


def test_stream_processes_available_input_files(spark, awkward_data, tmp_path):
    (tmp_path / "subscription_updates").mkdir()
    shutil.copy(
        f"{awkward_data}/subscription_updates.parquet",
        tmp_path / "subscription_updates",
    )
    assert (
        run(
            f"stream countries --inbox {tmp_path} --data {awkward_data} --out {tmp_path}"
        )
        == 0
    )
    assert_matches_sql(
        CountryKpis(spark, str(tmp_path)).result(),
        definition("country_kpis"),
        awkward_data,
    )
