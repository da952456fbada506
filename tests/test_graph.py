"""Tests for attendance graph loading and analytics, checked against pure-Python references."""

import random
from collections import Counter

import numpy as np
import pytest

from starmart.attendance.records import ID_COLUMNS, parse
from starmart.graph import jobs, queries
from starmart.plans.stages import StageError
from tests import brute_force
from tests.handmade import CSV_BY_TABLE
from tests.support import (
    to_multiset,
    check_each_data_set,
    run_reference_sql,
    stopping_at_write,
)

EXPECTED_EDGES = Counter(
    [
        ("ATTENDED", "1", "10"),
        ("ATTENDED", "1", "11"),
        ("TAUGHT_BY", "10", " Kim"),
        ("TAUGHT_BY", "11", ""),
        ("BELONGS_TO", "10", "NA"),
    ]
)


@pytest.fixture
def load(spark, tmp_path):
    for name, text in CSV_BY_TABLE.items():
        (tmp_path / f"{name}.csv").write_bytes(text.replace("\n", "\r\n", 1).encode())
    paths = [str(tmp_path / f"{name}.csv") for name in CSV_BY_TABLE]
    return lambda: jobs.load_attendance_graph(spark, *paths, str(tmp_path))


def test_graph_load_is_idempotent(load):
    assert to_multiset(load()) == EXPECTED_EDGES
    assert to_multiset(load()) == EXPECTED_EDGES


def test_rerun_recovers_from_interrupted_edge_write(spark, tmp_path, load):
    graph = jobs.GraphStore(spark, str(tmp_path))
    with stopping_at_write("/edges/"), pytest.raises(StageError, match="'edges'"):
        load()
    assert (graph.nodes.read().count(), graph.edges.read().count()) == (10, 0)
    assert to_multiset(load()) == EXPECTED_EDGES
    assert graph.nodes.read().count() == 10


def test_merge_inserts_only_new_edges_between_existing_nodes(spark, tmp_path, load):
    load()
    batch_df = spark.createDataFrame(
        [("1", "10"), ("2", "10"), ("02", "10"), ("9", "10")], ID_COLUMNS
    )
    for _ in range(2):
        merged_df = jobs.merge_attended_edges(parse(batch_df), str(tmp_path))
        assert to_multiset(merged_df) == Counter(
            [(1, 10, False), (1, 11, False), (2, 10, True)]
        )
    merged_df = jobs.merge_attended_edges(
        spark.createDataFrame([(2, 10), (3, 11)], ID_COLUMNS), str(tmp_path)
    )
    assert to_multiset(merged_df) == Counter(
        [(1, 10, False), (1, 11, False), (2, 10, False), (3, 11, True)]
    )


def attended(data_dir: str) -> list[tuple[int, int]]:
    return run_reference_sql("SELECT * FROM attended_pairs ORDER BY ALL", data_dir)


def get_student_ids(table: str, data_dir: str) -> list[int]:
    return [
        i
        for (i,) in run_reference_sql(
            f"SELECT DISTINCT student_id FROM {table}", data_dir
        )
        if i is not None
    ]


def test_resolves_instructors_transitively_by_name_and_email(spark, data_sets):
    def check(data_dir):
        records = run_reference_sql(
            """SELECT instructor_full_name AS name, instructor_email AS email, min(row_no), count(*)
               FROM typed_extract WHERE coalesce(name, email) IS NOT NULL GROUP BY ALL""",
            data_dir,
        )
        edges = [
            (first_row, (field_index, value.lower().strip(" ")))
            for *contact, first_row, _ in records
            for field_index, value in enumerate(contact)
            if value and value.strip(" ")
        ]
        component_ids = brute_force.connected_components(
            [record[2] for record in records], edges
        )
        assert to_multiset(queries.resolve_instructors(spark, data_dir)) == Counter(
            (name, email, component_ids[first_row], row_count)
            for name, email, first_row, row_count in records
        )

    check_each_data_set(spark, data_sets, check)
