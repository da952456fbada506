"""Tests for roster file ingestion, checked against Python's built-in decoders and CSV reader."""

import codecs
from collections import Counter

from starmart.rosters import files, queries
from starmart.sources.datasets import load
from starmart.warehouse.columns import HEADERS
from tests.brute_force import parse_roster
from tests.support import to_multiset, check_each_data_set, run_reference_sql

REQUIRED_COLUMNS = [
    "Student",
    "InstructorFullName",
    "GroupName",
    "SubscriptionStartDate",
    "SubscriptionProgress",
    "SubscriptionHasDiploma",
]


def get_subscription_files(data_dir: str) -> list[tuple[int, bytes]]:
    return run_reference_sql(
        "SELECT file_id, file_bytes FROM subscription_files ORDER BY 1", data_dir
    )


def test_parsed_records_match_reference(spark, data_sets):
    def check(data_dir):
        assert to_multiset(queries.read_subscription_files(spark, data_dir)) == Counter(
            (file_id, record_no, *record)
            for file_id, content in get_subscription_files(data_dir)
            for record_no, record in enumerate(parse_roster(content)[2], start=1)
        )

    check_each_data_set(spark, data_sets, check)


def test_header_report_matches_reference(spark, data_sets):
    def build_expected_report(file_id: int, content: bytes) -> tuple:
        encoding, header, _ = parse_roster(content)
        missing = set(HEADERS.values()) - set(header)
        missing_lists = [name for name in REQUIRED_COLUMNS if name in missing], sorted(
            missing - set(REQUIRED_COLUMNS)
        )
        return (
            file_id,
            encoding,
            content.startswith(codecs.BOM_UTF8),
            *missing_lists,
            not missing,
        )

    def check(data_dir):
        actual = sorted(queries.check_file_headers(spark, data_dir).collect())
        assert actual == [
            build_expected_report(*file) for file in get_subscription_files(data_dir)
        ]

    check_each_data_set(spark, data_sets, check)


def test_ingest_records_rejected_files_with_their_missing_columns(
    spark, awkward_data, tmp_path
):
    files.ingest(load(spark, awkward_data, "subscription_files"), str(tmp_path))
    missing_by_file = {
        i: set(HEADERS.values()) - set(parse_roster(c)[1])
        for i, c in get_subscription_files(awkward_data)
    }
    rejected_files = load(spark, str(tmp_path), "refused_files").collect()
    assert {
        row.file_id: {*row.missing_required, *row.missing_other}
        for row in rejected_files
    } == {file_id: columns for file_id, columns in missing_by_file.items() if columns}


def test_long_field_is_not_truncated_and_utf8_bom_invalidates_cp1252_header(spark):
    # Synthetic non-UTF-8 content, with and without a leading byte order mark (BOM).
    content = (
        ",".join(HEADERS.values()).encode()
        + b'\r\n5" \x80,,,,"'
        + b'a""\r\n' * 200_000
        + b'"\r\n'
    )
    files_df = spark.createDataFrame(
        [(1, content), (2, codecs.BOM_UTF8 + content)],
        "file_id BIGINT, file_bytes BINARY",
    )
    assert sorted(files.check_headers(files_df).collect()) == [
        (1, "cp1252", False, [], [], True),
        (2, "cp1252", True, ["Student"], [], False),
    ]
    actual = (
        files.read_records(files_df).select("file_id", "student", "industry").collect()
    )
    assert actual == [(1, '5" \N{EURO SIGN}', 'a"\r\n' * 200_000)]
