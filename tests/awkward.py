"""A small edge-case dataset. All names, addresses and corrupted values are synthetic test data.

The data is skewed: one group, session, student and subscription each account for about a third of their table.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starmart.warehouse.columns import COLUMNS, HEADERS

ACCENTED = ["Zo\N{LATIN SMALL LETTER E WITH ACUTE}", "Zoe\N{COMBINING ACUTE ACCENT}"]
# These two characters sort differently in UTF-16 order and code point order.
HIGH_CODE_POINT_CHARS = ["\N{FULLWIDTH LATIN CAPITAL LETTER A}", "\N{GRINNING FACE}"]
EDGE_CASE_TEXT = [
    " padded ",
    'say "hi", twice',
    "two\nlines",
    "back\\slash\\",
    "#1",
    *ACCENTED,
    *HIGH_CODE_POINT_CHARS,
]
MISSING = [None, "", "NA", "#N/A N/A"]
NAMES = [
    "Alice",
    "Alice",
    "alice",
    "Alice ",
    *EDGE_CASE_TEXT,
    *(f"Student {i}" for i in range(45)),
]
EDGE_CASE_DATES = [
    "2024-02-29",
    "2023-02-29",
    "2024-03-10 02:30:00",
    "2024-12-31T23:59:59",
    "2025-01-01",
    "1899-12-31",
    "2024-1-5",
    "2024-01-05 ",
    "2024-01-05\n",
    "31/12/2022",
    "TBD",
]
INVALID_IDS = [None, "", "guest", "1,204", "7.", "7\n", "1e3", "9223372036854775808"]
MAX_ID = 2**63 - 1
TIMESTAMP_TYPE = pa.timestamp("us")
TEXT_COLUMNS = dict.fromkeys(COLUMNS, pa.string())


def _random_date_string(rng: random.Random, day: date) -> str | None:
    variants = [
        day.isoformat(),
        f"{day.month}/{day.day}/{day.year}",
        f"{day} 18:45:{rng.randrange(60):02}",
    ]
    return rng.choice(variants if rng.random() < 0.8 else EDGE_CASE_DATES + MISSING)


def _random_record(rng: random.Random) -> dict:
    def random_value(*typical_values: str) -> str | None:
        return rng.choice(
            typical_values if rng.random() < 0.9 else EDGE_CASE_TEXT + MISSING
        )

    start_date = date(2023, 6, 1) + timedelta(days=rng.randrange(580))
    group = 0 if rng.random() < 1 / 3 else rng.randrange(1, 12)
    student_index = rng.randrange(len(NAMES))
    record = {
        "student": random_value(NAMES[student_index]),
        "student_gender": random_value("FM"[student_index % 2]),
        "student_birth_date": random_value(
            f"{1960 + student_index}-02-{27 + student_index % 3}", "2030-06-01"
        ),
        "professional_experience": rng.choice(
            ["3", "3.0", " 2.5", "-0.5", "-0", "+17\t", *MISSING]
        ),
        "industry": random_value(
            "Retail", "Software", "x" * 40_000 if student_index == 5 else "Retail"
        ),
        "group_name": f"G{group}",
        "session_name": "Spring",
        "track_name": f"Track {group % 4}",
        "hackerspace": f"Site {group % 3}",
        "country": ["Avrenia", "Belmorak", "North, Far"][group % 5 % 3],
        "product_schedule": ["Evening", "Full-time"][group % 2],
        "instructor_full_name": ["Kim", " KIM ", "Lee", "Lee-Park", " ", "Ola"][
            group % 6
        ],
        "instructor_email": [
            "kim@a.example",
            "NA",
            "lee@a.example",
            "LEE@a.example",
            " ",
        ][group % 5],
        "instructor_diploma": rng.choice(["MSc"] * 30 + ["PhD", None]),
        "subscription_start_date": _random_date_string(rng, start_date),
        "subscription_end_date": _random_date_string(
            rng, start_date + timedelta(days=rng.randrange(-10, 120))
        ),
        "diploma_date": rng.choice(
            [
                None,
                _random_date_string(
                    rng, start_date + timedelta(days=rng.randrange(-5, 99))
                ),
            ]
        ),
        "subscription_progress": rng.choice(
            ["100%", "87.5", "25 %", "50%%", "-5%", "150%", "0%", *MISSING]
        ),
        "subscription_has_diploma": rng.choice(
            ["True", "tRUE", "1", "False", "0", *MISSING]
        ),
    }
    if rng.random() < 0.25:
        record[rng.choice(COLUMNS[5:13])] = rng.choice(EDGE_CASE_TEXT + MISSING * 3)
    return record


def _updates(rng: random.Random, extract: list[dict]) -> list[dict]:
    invalid_values = {
        "professional_experience": "five",
        "subscription_progress": "50% ",
        COLUMNS[-1]: "Yes",
    }
    updates = []
    for update_id in range(1, 241):
        record = (
            dict(rng.choice(extract)) if rng.random() < 0.4 else _random_record(rng)
        )
        if rng.random() < 1 / 3:
            record |= {"student": "Student 0", "group_name": "G0"}
        record |= {
            column: value
            for column, value in invalid_values.items()
            if rng.random() < 0.04
        }
        changed_at = datetime(2025, 1, 1, 9) + timedelta(
            days=rng.choice([*range(31), *range(59, 100)])
        )
        metadata = {
            "update_id": update_id,
            "changed_at": changed_at,
            "received_at": changed_at + timedelta(days=rng.choice([0, 0, 0, 30])),
            "cancelled": rng.choice([False] * 6 + [None, True]),
        }
        updates += [record | metadata] * rng.choice([1, 1, 1, 2])
    return updates


def _files(rng: random.Random) -> list[dict]:
    contents = [b"", b"\r\n\n", ";".join(HEADERS.values()).encode()]
    for file_index in range(24):
        columns = rng.sample([*COLUMNS, "notes"], 20 if file_index % 6 else 17)
        buffer = io.StringIO()
        line_end = rng.choice(["\n", "\r\n"])
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(buffer, lineterminator=line_end, quoting=quoting)
        writer.writerows(
            [[]] * (file_index % 2)
            + [[HEADERS.get(name, "Notes, etc.") for name in columns]]
        )
        for _ in range(300 if file_index == 1 else file_index % 5):
            record = _random_record(rng) | {
                "industry": rng.choice(["\N{EURO SIGN}5 shop", *EDGE_CASE_TEXT])
            }
            fields = [record.get(name) for name in columns]
            writer.writerow(
                rng.choice([fields] * 5 + [[], [""], fields[:7], fields + ["surplus"]])
            )
        content = (
            buffer.getvalue()
            if file_index % 4
            else buffer.getvalue().removesuffix(line_end)
        )
        contents.append(
            content.encode(rng.choice(["utf-8", "utf-8-sig", "cp1252"]), "replace")
        )
    contents += contents[4:8]
    return [
        {
            "file_id": i,
            "file_name": "roster.csv",
            "received_at": datetime(2025, 1, i),
            "file_bytes": data,
        }
        for i, data in enumerate(contents, start=1)
    ]


def _generate_attendance_data(rng: random.Random) -> tuple[list, list, list]:
    def random_id_string(number: int) -> str | None:
        variants = [str(number)] * 8 + [
            f" {number}\t",
            f"{number:+}",
            f"{number:024}",
            f"{number}.7",
        ]
        return rng.choice(variants if rng.random() < 0.97 else INVALID_IDS)

    student_ids = [MAX_ID, *range(-1, len(NAMES) - 2)]
    students = [(random_id_string(i), name) for i, name in zip(student_ids, NAMES)]
    students += [
        ("12", "Student 0"),
        ("20", "Student 8 "),
        ("90", None),
        ("91", "NA"),
        (None, "Alice"),
    ]
    students += students[5:9]

    modules = ["SQL", "Python", "Git", "NA", "", None, *HIGH_CODE_POINT_CHARS]
    instructors = ["Kim", "12", "NA", None, *EDGE_CASE_TEXT]
    sessions = [
        (
            random_id_string(i),
            _random_date_string(rng, date(2024, 5, 1)),
            rng.choice(instructors),
            rng.choice(modules),
        )
        for i in [*range(60), *range(0, 60, 7)]
    ]

    cohorts = [
        (student_ids[11 * c : 11 * c + 12], range(1 + 12 * c, 13 + 12 * c))
        for c in range(4)
    ]
    pairs = [
        (s, k)
        for members, session_ids in cohorts
        for s in members
        for k in session_ids
        if rng.random() < 0.88
    ]
    pairs += [(rng.choice(student_ids[2:35]), 0) for _ in range(500)]
    pairs += [(12, rng.randrange(30)) for _ in range(500)]
    pairs += [(50, 55), (51, 55), (52, 56), (777, 1), (1, 777), (90, 2)]
    attendance = []
    for student_id, session_id in pairs:
        received_at = datetime(2024, 9, 1, 9) + timedelta(
            days=rng.randrange(220), seconds=rng.randrange(2)
        )
        row = (
            random_id_string(student_id),
            random_id_string(session_id),
            rng.choice([received_at] * 19 + [None]),
            received_at,
        )
        attendance += [row] * rng.choice([1] * 9 + [2])
    return students, sessions, attendance


def _generate_filters() -> list[tuple]:
    spring = date(2024, 3, 10)
    autumn = date(2024, 10, 1)
    settings = [
        (None, None, None, None),
        ([], [], None, (None, None)),
        (["Avrenia", "Avrenia", None], None, True, None),
        ([None], None, None, None),
        (["Nowhere"], ["Retail"], None, None),
        (["Belmorak", "North, Far"], ["Retail", " padded "], False, (spring, None)),
        (None, ["Software"], None, (None, autumn)),
        (None, None, None, (spring, spring)),
        (None, None, None, (autumn, spring)),
    ]
    return [
        (filter_id, *setting)
        for filter_id, setting in enumerate(settings + settings[2:3])
    ]


def _table(rows: list, columns: dict[str, pa.DataType]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(columns))


def generate_tables(seed: int = 0) -> dict[str, pa.Table]:
    rng = random.Random(seed)
    extract = [_random_record(rng) for _ in range(200)]
    extract += rng.sample(extract, 10)
    row_numbers = [-7, 2**62, *rng.sample(range(10_000), len(extract) - 2)]
    students, sessions, attendance = _generate_attendance_data(rng)
    string_type, long_type = pa.string(), pa.int64()
    return {
        "raw_subscriptions": _table(
            [
                record | {"row_no": row_no}
                for record, row_no in zip(extract, row_numbers)
            ],
            {"row_no": long_type, **TEXT_COLUMNS},
        ),
        "subscription_updates": _table(
            _updates(rng, extract),
            {
                "update_id": long_type,
                "changed_at": TIMESTAMP_TYPE,
                "received_at": TIMESTAMP_TYPE,
                "cancelled": pa.bool_(),
            }
            | TEXT_COLUMNS,
        ),
        "subscription_files": _table(
            _files(rng),
            {
                "file_id": long_type,
                "file_name": string_type,
                "received_at": TIMESTAMP_TYPE,
                "file_bytes": pa.binary(),
            },
        ),
        "students": _table(
            students, {"student_id": string_type, "student_name": string_type}
        ),
        "sessions": _table(
            sessions,
            dict.fromkeys(
                ["session_id", "session_date", "instructor", "module_name"], string_type
            ),
        ),
        "attendance": _table(
            attendance,
            {
                "student_id": string_type,
                "session_id": string_type,
                "checked_in_at": TIMESTAMP_TYPE,
                "received_at": TIMESTAMP_TYPE,
            },
        ),
        "dashboard_filters": _table(
            _generate_filters(),
            {
                "filter_id": long_type,
                "countries": pa.list_(string_type),
                "industries": pa.list_(string_type),
                "has_diploma": pa.bool_(),
                "date_range": pa.struct(
                    {"first_day": pa.date32(), "last_day": pa.date32()}
                ),
            },
        ),
    }


def write_data_set(output_dir: Path, tables: dict[str, pa.Table]) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
