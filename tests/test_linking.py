"""Tests for linking subscriptions to student IDs, checked against a pure-Python reference.

The names in the hand-written test data are fictional.
"""

import unicodedata
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations, groupby, product

from starmart.attendance import linking, queries
from starmart.warehouse.columns import END, START
from tests.brute_force import group_by_key
from tests.support import to_multiset, check_each_data_set, run_reference_sql


def words(name: str | None) -> frozenset:
    runs = groupby(unicodedata.normalize("NFC", name or "").lower(), str.isalpha)
    return frozenset("".join(letters) for is_word, letters in runs if is_word)


def compute_expected_links(data_dir: str) -> Counter:
    students = run_reference_sql(
        "SELECT student_id, student_name FROM parsed_students WHERE student_id IS NOT NULL",
        data_dir,
    )
    names_by_student = group_by_key(
        (student_id, words(name)) for student_id, name in students if words(name)
    )
    check_ins_by_instructor = defaultdict(list)
    for instructor, *check_in in run_reference_sql(
        """SELECT instructor, student_id, session_id, session_date
           FROM parsed_attendance JOIN parsed_sessions USING (session_id) WHERE session_date IS NOT NULL""",
        data_dir,
    ):
        check_ins_by_instructor[words(instructor)].append(check_in)

    links = Counter()
    for row_no, student, instructor, start, end in run_reference_sql(
        f"SELECT row_no, student, instructor_full_name, {START}::DATE, {END}::DATE FROM typed_extract",
        data_dir,
    ):
        tokens, check_ins = words(student), (
            check_ins_by_instructor[words(instructor)]
            if start and end and words(instructor)
            else []
        )
        sessions_by_student = group_by_key(
            (student_id, session)
            for student_id, session, day in check_ins
            if start <= day <= end
        )
        scores = {
            student_id: (
                len(sessions_by_student.get(student_id, ())),
                tokens in variants,
            )
            for student_id, variants in names_by_student.items()
            if tokens in variants
            or (
                tokens
                and student_id in sessions_by_student
                and any(tokens <= v or v <= tokens for v in variants)
            )
        }
        best_ids = [
            student_id
            for student_id, score in scores.items()
            if score == max(scores.values())
        ]
        links[
            row_no,
            best_ids[0] if len(best_ids) == 1 else None,
            len(best_ids),
            scores[best_ids[0]][0] if best_ids else None,
        ] += 1
    return links


def test_links_match_reference(spark, data_sets):
    def check(data_dir):
        assert to_multiset(
            queries.link_students(spark, data_dir)
        ) == compute_expected_links(data_dir)

    check_each_data_set(spark, data_sets, check)


def test_attendance_disambiguates_duplicate_names_and_confirms_variants(spark):
    date_range = datetime(2024, 1, 1), datetime(2024, 12, 31)
    name_variant = "LIND, Zoe\N{COMBINING ACUTE ACCENT} B."
    subscriptions = [
        ("Ana Ruiz", "Kim"),
        ("Ana Ruiz", "Lee"),
        (name_variant, "kim"),
        ("?", "Kim"),
    ]
    columns = ["row_no", "student", "instructor_full_name", START, END]
    subscriptions_df = spark.createDataFrame(
        [(n, *names, *date_range) for n, names in enumerate(subscriptions)], columns
    )
    students = [
        (1, "Ana Ruiz"),
        (2, "ruiz ana"),
        (3, "Zo\N{LATIN SMALL LETTER E WITH ACUTE} Lind"),
        (4, "Ana"),
    ]
    linked_df = linking.link_students(
        subscriptions_df,
        spark.createDataFrame(students, ["student_id", "student_name"]),
        spark.createDataFrame(
            [(10, "2024-05-05", " KIM")], ["session_id", "session_date", "instructor"]
        ),
        spark.createDataFrame(
            [(2, 10), (2, 10), (3, 10), (4, 10)], ["student_id", "session_id"]
        ),
    )
    assert sorted(linked_df.collect()) == [
        (0, 2, 1, 1),
        (1, None, 2, 0),
        (2, 3, 1, 1),
        (3, None, 0, None),
    ]


def test_confirmed_match_requires_token_subset_for_any_name_length(spark):
    names = [
        " ".join(tokens)
        for size in range(1, 5)
        for tokens in combinations(["an", "ana", "bo", "cy"], size)
    ]
    pairs = list(enumerate(product(names, names)))
    date_range = datetime(2024, 1, 1), datetime(2024, 12, 31)
    # Isolate each name pair with its own instructor and session.
    linked_df = linking.link_students(
        spark.createDataFrame(
            [
                (n, subscriber_name, "t" * (n + 1), *date_range)
                for n, (subscriber_name, _) in pairs
            ],
            ["row_no", "student", "instructor_full_name", START, END],
        ),
        spark.createDataFrame(
            [(n, student_name) for n, (_, student_name) in pairs],
            ["student_id", "student_name"],
        ),
        spark.createDataFrame(
            [(n, "2024-05-05", "t" * (n + 1)) for n, _ in pairs],
            ["session_id", "session_date", "instructor"],
        ),
        spark.createDataFrame([(n, n) for n, _ in pairs], ["student_id", "session_id"]),
    )
    assert sorted(linked_df.collect()) == [
        (
            (n, n, 1, 1)
            if words(a) <= words(b) or words(b) <= words(a)
            else (n, None, len(names), 0)
        )
        for n, (a, b) in pairs
    ]


def test_links_rows_independently_with_duplicates_and_nulls(spark):
    start = datetime(2024, 1, 1)
    end = datetime(2024, 12, 31)
    subscriptions = [
        *[(1, "Ana Ruiz", "Kim", start, end)] * 2,
        (2, "Ruiz, Ana", "KIM", start, end),
        (2, "Bo", "Kim", start, end),
        (3, "Ana Ruiz", None, start, end),
        (4, "Ana Ruiz", "Kim", None, end),
        (5, "Ana Ruiz", "Kim", end, start),
        (6, None, "Kim", start, end),
        (None, "Li", "Kim", start, end),
    ]
    students = [
        (1, "Ana Ruiz"),
        (1, "Ana Ruiz"),
        (2, "Bo Li"),
        (2, "Bo"),
        (None, "Ana Ruiz"),
        (3, None),
        (4, ""),
    ]
    sessions = [
        (10, "2024-05-05", "Kim"),
        (10, "2024-05-06", "Kim"),
        (11, None, "Kim"),
        (None, "2024-05-05", "Kim"),
    ]
    linked_df = linking.link_students(
        spark.createDataFrame(
            subscriptions, ["row_no", "student", "instructor_full_name", START, END]
        ),
        spark.createDataFrame(students, ["student_id", "student_name"]),
        spark.createDataFrame(sessions, ["session_id", "session_date", "instructor"]),
        spark.createDataFrame(
            list(product([1, 1, 2, 3, None], [10, 11, None])),
            ["student_id", "session_id"],
        ),
    )
    confirmed = [
        (1, 1, 1, 1),
        (1, 1, 1, 1),
        (2, 1, 1, 1),
        (2, 2, 1, 1),
        (None, 2, 1, 1),
    ]
    assert to_multiset(linked_df) == Counter(
        [*confirmed, (3, 1, 1, 0), (4, 1, 1, 0), (5, 1, 1, 0), (6, None, 0, None)]
    )
