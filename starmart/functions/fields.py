"""Parsers that convert CSV fields to typed values.

Each function takes the name of a string column and returns null for invalid input. Spark's casts
are far more lenient (accepting "1e3", "yes", "2023-05"), so a regex guards every cast.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.dates import from_epoch_seconds

# Null markers written by spreadsheets and DataFrame libraries.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_DECIMAL = r"[ \t]*[+-]?\d+(?:\.\d+)?[ \t]*"
_FLOAT_PATTERN = r"[ \t]*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?[ \t]*"
_ISO_DATE = r"(?:19|20)\d\d-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?"
_MONTH_FIRST_DATE = r"(\d\d?)/(\d\d?)/((?:19|20)\d\d)"


def _matches(column: str, pattern: str) -> str:
    return rf"`{column}` RLIKE r'\A(?:{pattern})\z'"


def text(column: str) -> Column:
    """Return the string unchanged, or null if it is one of `MISSING_MARKERS`."""
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return F.expr(f"CASE WHEN `{column}` NOT IN ({markers}) THEN `{column}` END")


def number(column: str) -> Column:
    """Parse a plain decimal number, allowing surrounding spaces and tabs."""
    return F.expr(
        f"CASE WHEN {_matches(column, _DECIMAL)} THEN try_cast(`{column}` AS DOUBLE) END"
    )


def parse_float(column: str) -> Column:
    """Parse a floating-point number, including forms such as ".5", "5." or "1.0E-4"."""
    return F.expr(
        f"CASE WHEN {_matches(column, _FLOAT_PATTERN)} THEN try_cast(`{column}` AS DOUBLE) END"
    )


def identifier(column: str) -> Column:
    """Parse a 64-bit ID. Any fractional part is stripped before casting, so 19-digit IDs stay exact.

    Nearly all IDs are plain integers, which take a fast path that skips the regex.
    """
    direct_cast = f"try_cast(`{column}` AS BIGINT)"
    return F.expr(f"""
        CASE WHEN string({direct_cast}) = `{column}` THEN {direct_cast}
             WHEN {_matches(column, _DECIMAL)}
             THEN try_cast(substring_index(`{column}`, '.', 1) AS BIGINT) END""")


def percentage(column: str) -> Column:
    """Parse a percentage, with or without trailing percent signs, into an unclamped fraction."""
    return F.expr(f"""
        CASE WHEN {_matches(column, _DECIMAL + "%*")}
             THEN try_cast(substring_index(`{column}`, '%', 1) AS DOUBLE) / 100 END""")


def flag(column: str) -> Column:
    """Parse "true" or "1" as 1 and "false" or "0" as 0, ignoring ASCII case."""
    return F.expr(f"""
        CASE WHEN {_matches(column, "(?i)false|0")} THEN 0
             WHEN {_matches(column, "(?i)true|1")} THEN 1 END""")


def timestamp(column: str, extra_formats: Sequence[str] = ()) -> Column:
    """Parse an ISO date, ISO datetime or M/d/yyyy date in the years 1900 to 2099 as TIMESTAMP_NTZ.

    `extra_formats` are Spark datetime patterns, tried in order as fallbacks.
    """
    parsed = F.expr(f"""
        try_cast(
            CASE WHEN {_matches(column, _ISO_DATE)} THEN `{column}`
                 WHEN {_matches(column, _MONTH_FIRST_DATE)}
                 THEN regexp_replace(`{column}`, r'{_MONTH_FIRST_DATE}', '$3-$1-$2') END
            AS TIMESTAMP_NTZ)""")
    fallbacks = [
        _parse_timestamp_with_format(column, pattern) for pattern in extra_formats
    ]
    return F.coalesce(parsed, *fallbacks) if fallbacks else parsed


def _parse_timestamp_with_format(column: str, pattern: str) -> Column:
    # Parse as UTC so that DST gaps in the session time zone can't shift the value.
    instant = F.try_to_timestamp(F.concat(column, F.lit(" Z")), F.lit(f"{pattern} X"))
    lower_bound, upper_bound = (
        F.expr(f"TIMESTAMP '{year}-01-01 00:00:00Z'") for year in (1900, 2100)
    )
    is_valid = (instant >= lower_bound) & (instant < upper_bound)
    if re.fullmatch(r"[dMy]+\W[dMy]+\W[dMy]+", pattern):
        # Spark would otherwise accept a day or month with any number of leading zeros.
        is_valid &= ~F.col(column).rlike(r"(?<!\d)0\d\d")
    return F.when(
        is_valid,
        from_epoch_seconds(F.unix_micros(instant).cast("decimal(19, 0)") / 1_000_000),
    )
