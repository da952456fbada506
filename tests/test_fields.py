"""Tests for field parsers."""

import re
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.functions import fields

EXPECTED_PARSED_VALUES = {
    fields.text: {
        "NA": None,
        "": None,
        "-1.#QNAN": None,
        "na": "na",
        " NA": " NA",
        " ": " ",
    },
    fields.number: {
        " +2.50\t": 2.5,
        "-3": -3.0,
        **dict.fromkeys(["1e3", ".5", "5.", "5d", "NaN", "Infinity", "2,5", "5\n"]),
        "\N{ARABIC-INDIC DIGIT FIVE}": None,
    },
    fields.identifier: {
        **dict.fromkeys(
            [" 7 ", "007", "+7", "7.7", "\t7", "0" * 40 + "7", "7." + "9" * 40], 7
        ),
        "-0.5": 0,
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(["9223372036854775808", "7\n", "7.", "12a", " ", "+", "- 7"]),
    },
    fields.percentage: {
        **dict.fromkeys(["87.5%", "87.5", "87.5 %%"], 0.875),
        "150%": 1.5,
        "-5%": -0.05,
        **dict.fromkeys(["87,5%", "%", "50% ", "%50", "5%0"]),
    },
    fields.flag: {
        "tRuE": 1,
        "1": 1,
        "FALSE": 0,
        "0": 0,
        **dict.fromkeys(["Yes", " true", "1.0", "01", "t"]),
    },
    fields.timestamp: {
        "2024-02-29": datetime(2024, 2, 29),
        "2/9/1900": datetime(1900, 2, 9),
        "02/09/2099": datetime(2099, 2, 9),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-12-31T23:59:59": datetime(2024, 12, 31, 23, 59, 59),
        **dict.fromkeys(
            [
                "2023-02-29",
                "1899-12-31",
                "2100-01-01",
                "2024-1-5",
                "2023-05",
                "13/1/2024",
            ]
        ),
        **dict.fromkeys(
            [
                "2024-01-01 24:00:00",
                "2024-01-01 10:00:60",
                "2024-01-01T10:00:00Z",
                " 1/1/2024",
            ]
        ),
    },
}


def parse_values(spark, texts, parse_expr) -> dict:
    return dict(
        spark.createDataFrame([(t,) for t in texts], "field STRING")
        .select("field", parse_expr)
        .collect()
    )


@pytest.mark.parametrize(
    "reader", EXPECTED_PARSED_VALUES, ids=lambda reader: reader.__name__
)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsers_return_expected_values(spark, configure, reader, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = EXPECTED_PARSED_VALUES[reader] | {None: None}
    assert parse_values(spark, expected, reader("field")) == expected


def test_default_date_formats_take_precedence_over_custom_formats(spark):
    parse_expr = fields.timestamp("field", ["d/M/yyyy", "dd.MM.yyyy"])
    assert parse_values(
        spark, ["1/2/2024", "31/1/2024", "05.06.2024", "soon"], parse_expr
    ) == {
        "1/2/2024": datetime(2024, 1, 2),
        "31/1/2024": datetime(2024, 1, 31),
        "05.06.2024": datetime(2024, 6, 5),
        "soon": None,
    }


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("0123456789+-. \t\ne", max_size=6), min_size=50, max_size=200))
def test_identifier_parses_only_plain_decimal_numbers(spark, texts):
    def reference_parse_id(text: str) -> int | None:
        match = re.fullmatch(r"([+-]?\d+)(\.\d+)?", text.strip(" \t"))
        return int(match[1]) if match else None

    assert parse_values(spark, texts, fields.identifier("field")) == {
        t: reference_parse_id(t) for t in texts
    }
