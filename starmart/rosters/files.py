"""Validation and parsing of CSV files that each have their own encoding and column order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import csv_text, fields
from starmart.sources.datasets import store
from starmart.warehouse.columns import COLUMNS, HAS_DIPLOMA, HEADERS, PROGRESS, START

FILES_SCHEMA = (
    "file_id BIGINT, file_name STRING, received_at TIMESTAMP_NTZ, file_bytes BINARY"
)

# Required to identify who took which course, when, and with what result.
REQUIRED_HEADERS = tuple(
    HEADERS[name]
    for name in (
        "student",
        "instructor_full_name",
        "group_name",
        START,
        PROGRESS,
        HAS_DIPLOMA,
    )
)
OTHER_HEADERS = tuple(sorted(set(HEADERS.values()) - set(REQUIRED_HEADERS)))

_RECORDS_PER_CHUNK = 256


def _header_array(headers: tuple[str, ...]) -> Column:
    return F.split(F.lit(",".join(headers)), ",")


def _decode_files(files: DataFrame) -> DataFrame:
    content = csv_text.decode(F.col("file_bytes"))
    header = csv_text.split_fields(csv_text.first_record(F.col("content")))
    return files.withColumn("content", content).withColumn("header", header)


def check_headers(files: DataFrame, keep: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """Report each file's `keep` columns, encoding, missing headers and whether it is accepted."""
    file_bytes = F.col("file_bytes")
    report = _decode_files(files).select(
        *keep,
        F.when(csv_text.is_utf8(file_bytes), "utf-8")
        .otherwise("cp1252")
        .alias("encoding"),
        csv_text.has_byte_order_mark(file_bytes).alias("has_bom"),
        F.array_except(_header_array(REQUIRED_HEADERS), "header").alias(
            "missing_required"
        ),
        F.array_except(_header_array(OTHER_HEADERS), "header").alias("missing_other"),
    )
    return report.withColumn(
        "accepted", F.size("missing_required") + F.size("missing_other") == 0
    )


def read_records(files: DataFrame) -> DataFrame:
    """Read the records of files that have all 19 headers, as strings with null for missing values.

    Records are repartitioned in chunks before their fields are split, so a large file is processed
    by many tasks.
    """
    positions = ", ".join(
        f"int(array_position(header, '{name}'))" for name in HEADERS.values()
    )
    has_all_headers = ~F.array_contains("positions", 0)
    records = F.when(has_all_headers, csv_text.split_records(F.col("content")))
    field_exprs = (
        f"get(fields, positions[{i}] - 1) AS {name}" for i, name in enumerate(COLUMNS)
    )
    return (
        _decode_files(files)
        .withColumn("positions", F.expr(f"array({positions})"))
        .select(
            "file_id", "positions", F.posexplode(records).alias("record_no", "record")
        )
        .filter("record_no > 0")
        .repartition("file_id", F.expr(f"record_no DIV {_RECORDS_PER_CHUNK}"))
        .withColumn("fields", csv_text.split_fields(F.col("record")))
        .selectExpr("file_id", "CAST(record_no AS BIGINT) AS record_no", *field_exprs)
        .withColumns({name: fields.text(name) for name in COLUMNS})
    )


def ingest(files: DataFrame, output_dir: str) -> DataFrame:
    """Write `refused_files` with their missing headers, then write and return `roster_records`."""
    report = check_headers(files, keep=("file_id", "file_name"))
    store(report.filter("NOT accepted").drop("accepted"), output_dir, "refused_files")
    return store(read_records(files), output_dir, "roster_records")
