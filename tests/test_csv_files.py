"""Tests for reading and writing CSV files. All test data, including malformed input, is synthetic."""

import csv
import io
import random
from datetime import datetime

import pytest

from starmart.operators.constraints import MissingColumnsError
from starmart.sources.csv_files import read_csv, read_export, write_csv
from tests.awkward import EDGE_CASE_TEXT
from tests.support import to_multiset, count_shuffled_rows

LEGACY_TEXT = [
    "\N{EURO SIGN} \N{EM DASH}",
    " a, b ",
    'a "b"',
    "\n",
    '"\n\n",\n',
    "back\\",
    "NA",
    "#",
    "id",
]
RECORDS = [(str(i), LEGACY_TEXT[i % len(LEGACY_TEXT)]) for i in range(600)]


def to_csv_text(records, line_end: str = "\n", header=("id", "unused", "text")) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(
        [header, [], *((i, "x", t) for i, t in records)]
    )
    return buffer.getvalue()


@pytest.fixture(params=["128m", "97"], ids=["whole files", "many splits"])
def read_in_order(spark, configure, request):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": request.param,
            "spark.sql.files.maxPartitionNum": "6",
        }
    )

    def read(path) -> list[tuple]:
        rows = read_csv(spark, str(path), ["id", "text"], "row_no").collect()
        assert len({row.row_no for row in rows}) == len(rows)
        return [row[1:] for row in sorted(rows)]

    return read


def test_detects_encoding_per_file_and_preserves_order(read_in_order, tmp_path):
    files = {
        "a [1].csv": ("cp1252", "\r\n"),
        "b 100%.csv": ("utf-8-sig", "\r\n"),
        "c.csv": ("utf-8", "\n"),
    }
    for index, (name, (encoding, line_end)) in enumerate(files.items()):
        text = to_csv_text(RECORDS[200 * index : 200 * (index + 1)], line_end)
        (tmp_path / name).write_bytes(text.removesuffix(line_end).encode(encoding))
    (tmp_path / "empty.csv").touch()
    assert read_in_order(tmp_path) == RECORDS


@pytest.mark.parametrize("last", ["z", "y\nz"])
def test_pads_short_records_and_distinguishes_empty_string_from_null(
    read_in_order, tmp_path, last
):
    (tmp_path / "a.csv").write_text(
        f'id,text\n1\n2,\n3,""\n4,a,surplus\n,\n5,"{last}"\n'
    )
    expected = [
        ("1", None),
        ("2", None),
        ("3", ""),
        ("4", "a"),
        (None, None),
        ("5", last),
    ]
    assert read_in_order(tmp_path / "a.csv") == expected


def test_resolves_headers_per_file_and_reports_file_with_missing_columns(
    read_in_order, tmp_path
):
    (tmp_path / "a.csv").write_text(to_csv_text(RECORDS[1:9]))
    (tmp_path / "b.csv").write_text(
        to_csv_text(RECORDS[1:9], header=("text", "un\nused", "id"))
    )
    assert read_in_order(tmp_path) == RECORDS[1:9] + [
        record[::-1] for record in RECORDS[1:9]
    ]
    (tmp_path / "c.csv").write_text("id,Text\n")
    with pytest.raises(MissingColumnsError, match=r"c\.csv lacks the columns text"):
        read_in_order(tmp_path)


def test_records_match_python_csv_reader(read_in_order, tmp_path):
    rng = random.Random(0)
    fragments = ["a", "bc", " ", ",", ",", '"', '"', '""', "\n", "\n", "\r\n", "\r"]
    texts = [
        "id,text\r\n1,a\n2,c\n",
        "id,text\n1,a\r\n2,c\r\n",
        'id,text\r\n1,"a\r\nb"\r\n',
        'id,text\n1,5" disk\n2,plain\n3,3" disk\n',
        "id,text\n1,a\rb\n",
        "\r\n\nid,text\n   \n1,a",
        'id,text\r1,a\r2,"b\rc"\r3,d\r',
        'id,text\n1,"' + "long\n" * 500 + '"\n2,b\n',
        # The last line closes any quoted field left open by the random input.
        *(
            "id,text\n" + "".join(rng.choices(fragments, k=600)) + '\nz"\n'
            for _ in range(12)
        ),
    ]
    expected = []
    for index, text in enumerate(texts):
        (tmp_path / f"{index:02}.csv").write_bytes(text.encode())
        expected += [
            (*record, "")[:2]
            for record in csv.reader(io.StringIO(text, newline=""))
            if record
        ][1:]
    assert [
        (key or "", text or "") for key, text in read_in_order(tmp_path)
    ] == expected


def test_only_multiline_records_are_shuffled(spark, tmp_path):
    records = [
        (str(i), "a\nb\nc" if i % 5000 == 1 else 'a, "b"') for i in range(20_000)
    ]
    (tmp_path / "a.csv").write_text(to_csv_text(records))
    df = read_csv(spark, str(tmp_path), ["id", "text"])
    assert count_shuffled_rows(df) <= 2 * 12
    assert sorted(df.collect()) == sorted(records)


@pytest.mark.parametrize("limit", ["_STRETCHES_PER_SPLIT", "_BROADCAST_LINES"])
def test_multiline_fallback_returns_same_records_when_limit_exceeded(
    read_in_order, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(f"starmart.sources.csv_files.{limit}", 1)
    (tmp_path / "a.csv").write_text(to_csv_text(RECORDS))
    assert read_in_order(tmp_path) == RECORDS


def test_unclosed_quote_raises_error_with_filename(read_in_order, tmp_path):
    (tmp_path / "a.csv").write_text('id,text\n1,a\n2,"b\n' + "3,c\n" * 100)
    with pytest.raises(ValueError, match=r"never closed in .*a\.csv"):
        read_in_order(tmp_path)


def test_reads_record_with_over_a_million_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_text('text\n"' + "\n" * 1_000_001 + '"\n')
    assert read_csv(spark, str(tmp_path), ["text"]).selectExpr(
        "length(text)"
    ).collect() == [(1_000_001,)]


def test_empty_file_reports_all_columns_missing(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\n")
    with pytest.raises(MissingColumnsError, match="id, text"):
        read_csv(spark, str(tmp_path), ["id", "text"])


def test_export_round_trips_and_overwrites_only_target_directory(spark, tmp_path):
    texts = [*EDGE_CASE_TEXT, *LEGACY_TEXT, "", None, "a\r\nb", "\r", "x" * 100_000]
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(1900, 1, 1, 0, 0, 0, 500_000),
        None,
    ]
    df = spark.createDataFrame(
        [(text, timestamps[i % 3], i / 7e9) for i, text in enumerate(texts)]
        + [(None, None, None)],
        "text STRING, at TIMESTAMP_NTZ, share DOUBLE",
    )
    (tmp_path / "notes.txt").write_text("kept")
    write_csv(df.union(df), str(tmp_path), "rows")
    path = write_csv(df, str(tmp_path), "rows")
    assert to_multiset(read_export(spark, path, df.schema)) == to_multiset(df)
    assert (tmp_path / "notes.txt").read_text() == "kept"
