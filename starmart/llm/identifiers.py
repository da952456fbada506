"""Finding and replacing email addresses, IP addresses, card numbers and phone numbers.

A span is (kind, start, end) in code points, with the end exclusive. Everything here is a column
expression whose cost is linear in the text, and n log n in its number of matches.
"""

from collections.abc import Callable
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
_IPV4_OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


class IdentifierRule(NamedTuple):
    """Leftmost, non-overlapping matches of `pattern` are spans if `accepts` holds for them."""

    name: str
    pattern: str
    accepts: Callable[[Column], Column]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once. Named any other way, it could be inlined into every step of a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each value combined with all before it, in passes that reach twice as far back each time.

    Appending results one by one would copy the whole array for each of them.
    """

    def double(so_far: Column, power: Column) -> Column:
        reach = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(
            so_far,
            lambda value, i: F.coalesce(
                combine(F.get(so_far, i - reach), value), value
            ),
        )

    return let(
        values,
        lambda own: F.aggregate(
            F.sequence(F.lit(0), F.length(F.bin(F.size(own))) - 1), own, double
        ),
    )


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_card_number(digits: Column) -> Column:
    def add_digit(total: Column, place: Column) -> Column:
        value = F.substring(digits, -place, 1).cast("int") * (2 - place % 2)
        return total + F.when(value > 9, value - 9).otherwise(value)

    luhn_sum = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit)
    return F.when(F.length(digits).between(13, 19), luhn_sum % 10 == 0)


# Look-behinds and possessive repeats change no match. They keep very long runs of letters or digits
# from taking quadratic time or overflowing the stack.
IDENTIFIER_RULES = (
    IdentifierRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    IdentifierRule(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda match: match.rlike(rf"^({_IPV4_OCTET}\.){{3}}{_IPV4_OCTET}$"),
    ),
    IdentifierRule(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda match: let(_extract_digits(match), _is_card_number),
    ),
    IdentifierRule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(9, 15),
    ),
)


def empty_spans() -> Column:
    return F.array().cast(_SPANS_TYPE)


def _span(kind: Column, start: Column, end: Column) -> Column:
    return F.struct(kind.alias("kind"), start.alias("start"), end.alias("end"))


def find_matches(text: Column, pattern: str) -> Column:
    """Every (match, start, end), in order. Positions come from the lengths of matches and gaps."""

    def placed(match: Column, end: Column) -> Column:
        return F.struct(
            match.alias("match"),
            (end - F.length(match)).alias("start"),
            end.alias("end"),
        )

    def place(matches: Column) -> Column:
        gaps = F.when(
            F.size(matches) > 0, F.slice(F.split(text, pattern), 1, F.size(matches))
        ).otherwise(matches)
        steps = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        return F.zip_with(matches, _prefix_scan(steps, add), placed)

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), place)


def find_spans(text: Column, kind: IdentifierRule) -> Column:
    """The spans of one kind, in order."""
    accepted = F.filter(
        find_matches(text, kind.pattern), lambda found: kind.accepts(found["match"])
    )
    return F.transform(
        accepted, lambda found: _span(F.lit(kind.name), found["start"], found["end"])
    )


def identifier_spans(text: Column) -> Column:
    """The spans of all `KINDS`, by kind and then by start. Different kinds may overlap."""
    found = F.concat(*(find_spans(text, kind) for kind in IDENTIFIER_RULES))
    return F.when(text.rlike("[0-9@]"), found).otherwise(empty_spans())


def encode_utf32(text: Column) -> Column:
    """The text at four bytes per code point, so that `excerpt` need not scan it from the start."""
    return F.encode(text, "UTF-32")


def utf32_substring(indexed_text: Column, start: Column, end: Column) -> Column:
    # The decoder drops one leading byte order mark, which must not be a character of the text.
    part = F.substring(indexed_text, 4 * start + 1, 4 * (end - start))
    return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), part), "UTF-32")


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Put `replacement(kind, original)` in the place of each span. Overlaps go to the earlier span."""

    def trim(ordered: Column) -> Column:
        reached = F.slice(
            F.concat(F.array(F.lit(0)), _prefix_scan(ordered["end"], F.greatest)),
            1,
            F.size(ordered),
        )
        rests = F.zip_with(
            ordered,
            reached,
            lambda s, taken: _span(s["kind"], F.greatest(s["start"], taken), s["end"]),
        )
        return F.filter(rests, lambda rest: rest["start"] < rest["end"])

    def rewrite(source: Column, apart: Column) -> Column:
        def gap_after(number: Column) -> Column:
            end = F.coalesce(
                F.get(apart, number + 1)["start"], F.shiftright(F.length(source), 2)
            )
            return utf32_substring(
                source, F.zeroifnull(F.get(apart, number)["end"]), end
            )

        def replaced(span: Column, number: Column) -> Column:
            original = utf32_substring(source, span["start"], span["end"])
            return F.concat(replacement(span["kind"], original), gap_after(number))

        return F.concat(
            gap_after(F.lit(-1)), F.array_join(F.transform(apart, replaced), "")
        )

    longest_first = F.transform(
        spans, lambda s: F.struct(s["start"], -s["end"], s.alias("span"))
    )
    apart = let(F.sort_array(longest_first)["span"], trim)
    return let(
        encode_utf32(text),
        lambda source: let(apart, lambda listed: rewrite(source, listed)),
    )
