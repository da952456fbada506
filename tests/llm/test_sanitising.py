"""Tests for PII detection and masking. All names, addresses and numbers are synthetic."""

import random
import re
from collections import Counter
from hashlib import sha256

from pyspark.sql import functions as F

from starmart.llm import queries
from starmart.llm.identifiers import identifier_spans, replace_spans
from starmart.llm.sanitising import sanitise
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    assign_doc_ids,
    generate_text,
    load_sample_corpus,
)
from tests.support import to_multiset, get_executed_plan


def extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def is_luhn_valid(digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda m: max(map(int, m.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda m: 13 <= len(extract_digits(m)) <= 19
        and is_luhn_valid(extract_digits(m)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: 9 <= len(extract_digits(m)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple]:
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def reference_masking(text: str | None, spans: list[tuple]) -> str:
    text, parts, last_end = text or "", [], 0
    for pii_type, start, end in sorted(
        spans, key=lambda span: (span[1], -span[2], span[0])
    ):
        if end > last_end:
            parts += [text[last_end:start], f"[{pii_type.upper()}]"]
            last_end = end
    return "".join(parts) + text[last_end:]


def test_sample_pii_matches_reference(spark, larger_data):
    result_df = queries.personal_data(spark, larger_data)
    actual = collect_by_id(
        result_df, "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"
    )
    for doc_id, text in load_sample_corpus("sf0.01"):
        spans = reference_spans(text)
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        type_counts = Counter(pii_type for pii_type, *_ in spans)
        assert actual[doc_id][:5] == (
            *(type_counts[pii_type] for pii_type in REFERENCE_PII_PATTERNS),
            sha256(serialised_spans.encode()).hexdigest(),
        )
        assert re.fullmatch(
            re.escape(serialised_spans) + r"(,term:\d+:\d+)*", actual[doc_id][5]
        )
    assert not re.search("Python|Arrow", get_executed_plan(result_df))


def test_masks_identifiers_in_edge_case_text(spark):
    fragments = "a@b.c|x.y@mail.example|@|.|-|+| |\n|😀|\ufeff|é|1|0|256|10.0.0.001|4111 1111 1111 1111|+1 (555) 010-0199"
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(fragments.split("|"), k=rng.randrange(1, 14)))
        for _ in range(600)
    ]
    docs = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS[:-1],
            *random_texts,
            "a@b.c+d@e.f",
            "+4222222222222",
            "9" * 40 + ".1.1.1",
        ]
    )
    actual = collect_by_id(
        sanitise(create_documents_df(spark, docs), max_disclosure=2), "spans", "text"
    )
    for doc_id, text in docs:
        spans = reference_spans(text)
        assert ([tuple(span) for span in actual[doc_id][0]], actual[doc_id][1]) == (
            spans,
            reference_masking(text, spans),
        )


def test_handles_long_repetitive_text(spark):
    texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "x" * 300_000 + " 1",
        "a@" + "b." * 100_000,
        "é u@v.example " * 3000,
    ]
    actual = collect_by_id(
        sanitise(create_documents_df(spark, list(enumerate(texts)))), "text"
    )
    assert actual == {
        0: texts[0],
        1: texts[1],
        2: texts[2],
        3: "[EMAIL].",
        4: "é [EMAIL] " * 3000,
    }


def test_masks_100k_identifiers_in_one_document(spark):
    text_col = F.col("text")
    masked_col = replace_spans(
        text_col, identifier_spans(text_col), lambda pii_type, _: pii_type
    )
    assert create_documents_df(spark, [(0, "é u@v.example " * 100_000)]).select(
        masked_col
    ).collect() == [("é email " * 100_000,)]


def test_quasi_identifiers_are_generalised_or_masked(spark):
    pii_docs = [
        (i, f"note{i} the Quillfeather of 75011 is at q@mail.example") for i in range(4)
    ]
    background_docs = [
        (i, f"note{i} the house of 750{i} is at {generate_text(i, 8)}")
        for i in range(20, 90)
    ]
    duplicate_docs = [(i, "the Marzipan of 10.0.0.1") for i in range(100, 105)]
    actual = collect_by_id(
        sanitise(
            create_documents_df(spark, [*pii_docs, *background_docs, *duplicate_docs])
        ),
        "text",
        "spans",
    )
    assert actual[0][0] == "note0 the [TERM] of 750* is at [EMAIL]"
    assert [tuple(span) for span in actual[0][1]] == [
        ("email", 38, 52),
        ("term", 10, 22),
        ("term", 26, 31),
    ]
    assert actual[100][0] == "the Marzipan of [IP]"
    assert all(actual[i] == (text, []) for i, text in background_docs)


def test_masks_rare_identifier_parts_seen_in_only_one_document(spark):
    filler = generate_text(0, 100)
    pii_doc = (
        0,
        f"Ada Quillfeather and ZYXWELL {filler} ada.quillfeather@mail.example zyxwell@mail.example",
    )
    background_docs = [
        (i, f"Ada quit the mail example {generate_text(i, 8)}") for i in range(1, 70)
    ]
    actual = collect_by_id(
        sanitise(create_documents_df(spark, [pii_doc, *background_docs])),
        "text",
        "spans",
    )
    assert actual[0][0] == f"Ada Qui* and [TERM] {filler} [EMAIL] [EMAIL]"
    assert [tuple(span) for span in actual[0][1][2:]] == [
        ("term", 4, 16),
        ("term", 21, 28),
    ]
    assert all(actual[i] == (text, []) for i, text in background_docs)


def test_masks_names_regardless_of_distance_from_identifier(spark):
    filler = generate_text(0, 100)
    distant_docs = [
        (i, f"Zyxwell note{i} {filler} q@mail.example 10.0.0.1") for i in range(4)
    ]
    distant_phone_docs = [
        (i, f"Vexley note{i} {filler} +1 555 010 0199") for i in range(4, 8)
    ]
    adjacent_phone_docs = [(i, f"note{i} Vexley +1 (555) 010-0199") for i in (8, 9)]
    background_docs = [(i, f"mail example note{i} {filler}") for i in range(20, 90)]
    actual = collect_by_id(
        sanitise(
            create_documents_df(
                spark,
                [
                    *distant_docs,
                    *distant_phone_docs,
                    *adjacent_phone_docs,
                    *background_docs,
                ],
            )
        ),
        "text",
    )
    assert actual[0] == f"[TERM] note0 {filler} [EMAIL] [IP]"
    assert actual[4] == f"[TERM] note4 {filler} [PHONE]"
    assert actual[8] == "note8 [TERM] [PHONE]"
    assert all(actual[i] == text for i, text in background_docs)


def test_masks_quasi_identifiers_in_documents_without_direct_identifiers(spark):
    templated_docs = [
        (i, f"Dear Zyxwell, see note{i} and write to q@mail.example") for i in range(4)
    ]
    dissimilar_docs = [
        (i, f"Vexley {generate_text(i, 30)} +1 555 010 0199") for i in (4, 5)
    ]
    near_duplicates = [
        (i, f"Marzipan {generate_text(6, 30)} note{i} 10.0.0.1") for i in (6, 7)
    ]
    term_only_docs = [
        (8, "ask ZYXWELL"),
        (8, "ask ZYXWELL"),
        (None, "ask Vexley"),
        (9, "ask Kwok"),
        (10, "ask for Marzipan"),
    ]
    background_docs = [
        (i, "Dear all, see the note and write to mail or ask for an example")
        for i in range(20, 2000)
    ]
    result_df = sanitise(
        create_documents_df(
            spark,
            [
                *templated_docs,
                *dissimilar_docs,
                *near_duplicates,
                (11, "kwok@mail.example"),
                *term_only_docs,
                *background_docs,
            ],
        )
    )
    row_counts = Counter(
        (row.doc_id, row.text, *map(tuple, row.spans)) for row in result_df.collect()
    )
    assert {
        row: count for row, count in row_counts.items() if row[1].startswith("ask")
    } == {
        (8, "ask [TERM]", ("term", 4, 11)): 2,
        (None, "ask [TERM]", ("term", 4, 10)): 1,
        (9, "ask [TERM]", ("term", 4, 8)): 1,
        (10, "ask for Marzipan"): 1,
    }
    assert row_counts.total() == 14 + len(background_docs) and all(
        row_counts[doc] == 1 for doc in background_docs
    )


def test_sanitise_preserves_all_rows(spark):
    docs = [
        (1, "a@b.c"),
        (1, "a@b.c"),
        (None, "to a@b.c"),
        (None, "to  a@b.c"),
        (2, "to a@b.c"),
    ]
    assert to_multiset(
        sanitise(create_documents_df(spark, docs)).select("doc_id", "text")
    ) == Counter((doc_id, text.replace("a@b.c", "[EMAIL]")) for doc_id, text in docs)
    assert sanitise(create_documents_df(spark, [])).count() == 0
