"""Type conversion for string columns and imputation of missing values."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import fields
from starmart.functions.dates import timestamp_literal
from starmart.operators.statistics import fill_statistics

ColumnParser = Callable[[str], Column]


def is_unparseable(column: str, parser: ColumnParser) -> Column:
    """Return whether the column has a non-missing value that `parser` can't parse."""
    return fields.text(column).isNotNull() & parser(column).isNull()


def make_strict_parser(parser: ColumnParser) -> ColumnParser:
    """Wrap `parser` to fail the job on an unparseable value instead of returning null."""

    def parse(column: str) -> Column:
        parse_error = F.raise_error(
            F.concat(F.lit(f"unreadable {column}: "), F.col(column))
        )
        return F.coalesce(
            parser(column), F.when(fields.text(column).isNotNull(), parse_error)
        )

    return parse


def infer_types(df: DataFrame) -> DataFrame:
    """Replace missing-value markers with null, and cast each string column whose values all fit one type.

    The candidate types are bigint, double and boolean. Inference scans all rows in a single pass.
    A column with only missing values remains a string column.
    """

    def build_candidates(column: str) -> list[Column]:
        as_integer = F.when(~F.col(column).contains("."), fields.identifier(column))
        return [
            as_integer,
            fields.parse_float(column),
            fields.flag(column) == 1,
            fields.text(column),
        ]

    candidates_by_column = {
        column: build_candidates(column)
        for column, dtype in df.dtypes
        if dtype == "string"
    }
    if not candidates_by_column:
        return df
    parsed_counts = df.agg(
        *(
            F.array(*map(F.count, candidates))
            for candidates in candidates_by_column.values()
        )
    ).first()
    return df.withColumns(
        {
            column: candidates[counts.index(max(counts)) if any(counts) else -1]
            for (column, candidates), counts in zip(
                candidates_by_column.items(), parsed_counts
            )
        }
    )


def parse_ids(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as 64-bit IDs. Unparseable values become null."""
    return df.withColumns({column: fields.identifier(column) for column in columns})


def parse_timestamps(
    df: DataFrame, columns: Sequence[str], extra_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse string columns as timestamps without time zone. Unparseable values become null."""
    return df.withColumns(
        {column: fields.timestamp(column, extra_formats) for column in columns}
    )


def percent_to_fraction(df: DataFrame, column: str) -> DataFrame:
    """Convert percentages to fractions ("87.5%" to 0.875) and missing values to 0. Invalid values fail the job."""
    return df.withColumn(
        column, F.coalesce(make_strict_parser(fields.percentage)(column), F.lit(0.0))
    )


def flag_to_int(df: DataFrame, column: str) -> DataFrame:
    """Convert flags to 1 or 0 and missing values to 0. Invalid values fail the job."""
    return df.withColumn(
        column, F.coalesce(make_strict_parser(fields.flag)(column), F.lit(0))
    )


def fill_nulls(df: DataFrame, fill_values: Mapping[str, object]) -> DataFrame:
    """Fill nulls like `fillna`, but also accept timestamps without time zone, and None as a no-op."""

    def to_literal(value: object) -> Column:
        return (
            timestamp_literal(value.isoformat())
            if isinstance(value, datetime)
            else F.lit(value)
        )

    return df.withColumns(
        {
            name: F.coalesce(name, to_literal(value))
            for name, value in fill_values.items()
        }
    )


def impute(
    df: DataFrame,
    medians: Sequence[str] = (),
    modes: Sequence[str] = (),
    required: Sequence[str] = (),
) -> DataFrame:
    """Impute numeric and timestamp columns with their exact median, and string columns with their mode.

    An all-null column stays null, or raises ValueError if it is `required` and `df` is not empty.
    """
    fill_values = fill_statistics(df, medians, modes).collect()[0].asDict()
    all_null_columns = [name for name in required if fill_values[name] is None]
    if all_null_columns and not df.isEmpty():
        raise ValueError(f"missing in every row: {', '.join(all_null_columns)}")
    return fill_nulls(df, fill_values)
