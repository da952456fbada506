"""Expressions for parsing CSV content stored in a column rather than in a file."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

# Windows-1252 differs from ISO-8859-1, which every JVM supports, only in the bytes 0x80 to 0x9F.
_C1_CONTROL_BYTES = bytes(range(0x80, 0xA0))

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_QUOTED = f'"{_QUOTED_TEXT}"'
_CLOSED_FIELD = rf'(?:{_QUOTED}|(?!"))[^,\r]*+'
FIELD_PATTERN = rf"(?:{_QUOTED})?(?:[^,\r\n]++|\r(?!\n))*+"
RECORD_PATTERN = rf"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"


def latin1_as_cp1252(decoded: Column) -> Column:
    """Reinterpret text that was decoded as ISO-8859-1 as Windows-1252."""
    return F.translate(
        decoded,
        _C1_CONTROL_BYTES.decode("latin-1"),
        _C1_CONTROL_BYTES.decode("cp1252", "replace"),
    )


def decode_cp1252(content: Column) -> Column:
    return latin1_as_cp1252(F.decode(content.cast("binary"), "ISO-8859-1"))


def is_utf8(content: Column) -> Column:
    return F.is_valid_utf8(content.cast("string"))


def has_byte_order_mark(content: Column) -> Column:
    return F.startswith(content.cast("binary"), F.lit(BYTE_ORDER_MARK.encode()))


def decode(content: Column) -> Column:
    """Decode bytes as UTF-8, stripping a leading BOM. If invalid, decode the whole value as Windows-1252."""
    bom_size = F.when(
        has_byte_order_mark(content), len(BYTE_ORDER_MARK.encode())
    ).otherwise(0)
    return F.when(
        is_utf8(content), F.substr(content, bom_size + 1).cast("string")
    ).otherwise(decode_cp1252(content))


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a record's first line has an unclosed quoted field. Mid-field quotes are literal."""
    return line.contains('"') & ~line.rlike(
        rf"\A{_CLOSED_FIELD}(?:[,\r]{_CLOSED_FIELD})*+\z"
    )


def split_at_carriage_returns(text: Column) -> Column:
    """Split text into non-empty records at unquoted carriage returns. All line feeds must be quoted."""
    pattern = rf"(?!\r|\z){_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+"
    is_single_record = (text != "") & ~text.contains("\r")
    return F.when(is_single_record, F.array(text)).otherwise(
        F.regexp_extract_all(text, F.lit(pattern), 0)
    )


def split_records(csv: Column) -> Column:
    """Split CSV text into an array of records, dropping empty lines and line terminators."""
    return F.regexp_extract_all(csv, F.lit(rf"(?!\r?\n|\z){RECORD_PATTERN}"), 0)


def first_record(csv: Column) -> Column:
    """Return the first record of CSV text, or an empty string if there is none."""
    return F.regexp_extract(csv, rf"(?!\r?\n){RECORD_PATTERN}", 0)


def split_fields(record: Column) -> Column:
    """Split a record into an array of fields and unquote them. Empty fields without quotes become null."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({FIELD_PATTERN})"), 1
    )
    return F.transform(
        F.when(record.contains('"'), raw_fields).otherwise(F.split(record, ",")),
        _unquote,
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, rf'\A"({_QUOTED_TEXT})"', 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_replace(field, rf"\A{_QUOTED}", "")
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).when(
        field != "", field
    )
