"""Read CSV files with headers regardless of size and encoding, and write lossless exports.

Spark's CSV reader either misparses quoted line breaks or reads each file in a single task. This
module splits files as plain text instead. A first pass summarizes each split's quote state
transitions, which determines whether a split starts inside a quoted field and which lines may belong
to a multiline record. Only those lines are shuffled when the records are assembled.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions import csv_text
from starmart.operators.constraints import MissingColumnsError
from starmart.plans.checkpoints import Checkpoint

# With a Unicode noncharacter as the null marker, an empty field is null and "" stays an empty string.
_DIALECT = {"escape": '"', "nullValue": chr(0xFDD0)}
# Metadata for this many splits (over 100 TB of input) takes a few hundred megabytes.
_MAX_BROADCAST_SPLITS = 1_000_000
# Exceeding either limit shuffles more lines than necessary but does not change the result.
_STRETCHES_PER_SPLIT = 512
_BROADCAST_LINES = 4_000_000
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_FILE_METADATA_COLUMNS = ("utf8", "header_line", "positions")


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    order: str | None = None,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read `columns` as strings from a file or directory, resolving them against each file's header.

    Files are decoded as UTF-8, with or without a byte order mark, falling back to Windows-1252.
    Records may end in any mix of LF, CRLF and CR, and match those parsed by Python's `csv` module.
    Empty lines are skipped, an unquoted empty field is null, and an unclosed quote raises an error.

    `aliases` maps a column to an alternative header name. `order` names an extra column that
    increases monotonically, but not consecutively, by file name and position in the file.
    """
    lines = _read_lines(spark, path)
    column_aliases = [(name, (aliases or {}).get(name, name)) for name in columns]
    splits = _with_header_positions(_compute_split_metadata(lines), column_aliases)
    if splits["unclosed"]:
        raise ValueError(f"a quote is opened but never closed in {splits['unclosed']}")
    if splits["broken_headers"]:
        headers = (
            _merge_multiline_records(lines, splits)
            .filter("line = header_line")
            .selectExpr("header_line", "value AS header")
        )
        splits = _with_header_positions(
            splits.rows.drop("header").join(headers, "header_line"), column_aliases
        )
    if splits["incomplete"] or not splits["count"]:
        file, positions = splits["incomplete"] or (path, [0] * len(columns))
        raise MissingColumnsError(
            [name for name, position in zip(columns, positions) if not position], file
        )

    records = F.transform(
        csv_text.split_at_carriage_returns(F.col("text")), csv_text.split_fields
    )
    order_exprs = (
        [f"line * {splits['records_per_line']} + record_no AS `{order}`"]
        if order
        else []
    )
    return (
        _merge_multiline_records(lines, splits)
        .withColumn("text", _decode_line("value"))
        .select(
            "line",
            *_FILE_METADATA_COLUMNS,
            F.posexplode(records).alias("record_no", "fields"),
        )
        .filter("line != header_line OR record_no > 0")
        .selectExpr(
            *order_exprs,
            *(
                f"get(fields, positions[{i}] - 1) AS `{name}`"
                for i, name in enumerate(columns)
            ),
        )
    )


def write_csv(df: DataFrame, output_dir: str, name: str) -> str:
    """Write `df` as UTF-8 part files with headers to `output_dir/name` and return that path.

    Overwrites any export of the same name. Nulls become empty fields and whitespace is preserved.
    """
    path = f"{output_dir}/{name}"
    timestamps = {
        c: F.col(c).cast("string") for c, dtype in df.dtypes if dtype == "timestamp_ntz"
    }
    df.withColumns(timestamps).write.mode("overwrite").csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return path


def read_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of `write_csv` with the given schema."""
    return spark.read.options(**_DIALECT).csv(
        path, schema=schema, header=True, multiLine=True
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return (file, split, row, value) for each LF-delimited line, without decoding it."""
    # Pin the partition count: by default it depends on the active cores, and both passes need identical splits.
    if spark.conf.get(_MIN_PARTITIONS_KEY, None) is None:
        spark.conf.set(_MIN_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS row",
        "value",
    )


def _decode_line(column: str) -> Column:
    text = F.when(F.col("utf8"), F.col(column)).otherwise(
        csv_text.decode_cp1252(F.col(column))
    )
    return F.rtrim(text, F.lit("\r"))


def _with_quote_transitions(lines: DataFrame) -> DataFrame:
    """Flag whether each line ends inside quotes when it starts outside (`opens`) or inside (`stays`)."""
    line = F.col("value")
    stays_quoted = ~line.contains('"') | csv_text.ends_inside_quotes(
        F.concat(F.lit('"'), line)
    )
    return lines.withColumns(
        {"opens": csv_text.ends_inside_quotes(line), "stays": stays_quoted}
    )


def _with_quote_state(
    transitions: DataFrame, window: WindowSpec, initial_state: Column
) -> DataFrame:
    """Add the `begins_inside` and `ends_inside` quote flags to each line or split.

    The state is derived from the last transition whose end state is independent of its start state,
    and the parity of the toggles since then.
    """
    flipped = F.count_if(F.expr("opens AND NOT stays")).over(window) % 2 == 1
    base_state = F.last(
        F.expr("IF(opens = stays, opens != flipped, NULL)"), ignorenulls=True
    ).over(window)
    return (
        transitions.withColumn("flipped", flipped)
        .withColumn(
            "ends_inside", F.coalesce(base_state, initial_state) != F.col("flipped")
        )
        .withColumn(
            "begins_inside",
            F.coalesce(F.lag("ends_inside").over(window), initial_state),
        )
    )


def _compute_split_metadata(lines: DataFrame) -> DataFrame:
    """Return one row per split, with its file's metadata and the state carried over from earlier splits.

    `shift` is the offset from row ID to line number. If the split starts mid-record, `continues` is
    that record's first line. Rows outside the `stretches` ranges both start and end outside quotes.
    """

    def row_range_sql(start_row: str, end_transition_index: str) -> str:
        return f"struct({start_row} AS low, coalesce(get(turns, {end_transition_index}).row, first_row + lines - 1) AS high)"

    def open_record_start_sql(initial_value: str) -> str:
        merge_expr = "IF(IF(began IS NULL, turn.opens, turn.stays), coalesce(began, turn.row), NULL)"
        return f"aggregate(turns, {initial_value}, (began, turn) -> {merge_expr})"

    quoted_ranges = f"array_compact(transform(turns, (turn, i) -> IF(turn.opens, {row_range_sql('turn.row', 'i + 1')}, NULL)))"
    splits = (
        _with_quote_transitions(lines)
        .selectExpr(
            "*", r"octet_length(value) - octet_length(replace(value, '\r')) AS returns"
        )
        .groupBy("file", "split")
        .agg(
            F.expr("min(row) AS first_row"),
            F.expr("count(*) AS lines"),
            F.expr("max(returns) AS returns"),
            F.expr("bool_and(is_valid_utf8(value)) AS utf8"),
            F.expr(
                "min(IF(octet_length(value) > returns, struct(row, value), NULL)) AS first_filled"
            ),
            F.expr(
                "sort_array(collect_list(IF(opens OR NOT stays, struct(row, opens, stays), NULL))) AS turns"
            ),
        )
        .selectExpr(
            "* EXCEPT (turns)",
            f"{open_record_start_sql('bigint(NULL)')} AS fresh",
            f"{open_record_start_sql('-1L')} AS carried",
            f"{row_range_sql('first_row', '0')} AS lead_in",
            f"IF(size({quoted_ranges}) > {_STRETCHES_PER_SPLIT}, array({row_range_sql('first_row', '-1')}), {quoted_ranges}) AS opened",
        )
        .selectExpr(
            "*",
            "fresh IS NOT NULL AS opens",
            "carried IS NOT NULL AS stays",
            "sum(lines) OVER (ORDER BY file, split) - lines - first_row AS shift",
        )
    )
    preceding_window = "PARTITION BY file ORDER BY split ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    open_record_line = "IF(begins_inside, nullif(carried, -1), fresh) + shift"
    header = "IF(first_filled IS NULL, NULL, struct(first_filled.row + shift AS line, first_filled.value))"
    return (
        _with_quote_state(
            splits, Window.partitionBy("file").orderBy("split"), F.lit(False)
        )
        .selectExpr(
            *("file", "split", "shift", "returns", "first_row + shift AS first_line"),
            "IF(begins_inside, concat(array(lead_in), opened), opened) AS stretches",
            f"IF(begins_inside, max({open_record_line}) OVER ({preceding_window}), NULL) AS continues",
            "max_by(ends_inside, split) OVER (PARTITION BY file) AS unclosed",
            "bool_and(utf8) OVER (PARTITION BY file) AS utf8",
            f"min({header}) OVER (PARTITION BY file) AS header",
        )
        .filter("header IS NOT NULL")
        .selectExpr(
            "* EXCEPT (header)", "header.line AS header_line", "header.value AS header"
        )
    )


def _with_header_positions(
    splits: DataFrame, column_aliases: Sequence[tuple[str, str]]
) -> Checkpoint:
    """Checkpoint the splits with each column's 1-based position in the header, or 0 if it is missing."""
    header_names = csv_text.split_fields(
        F.get(csv_text.split_at_carriage_returns(_decode_line("header")), 0)
    )

    def find_position(name_and_alias: Column) -> Column:
        name_position, alias_position = (
            F.array_position("names", name_and_alias[i]).cast("int") for i in range(2)
        )
        return F.when(name_position > 0, name_position).otherwise(alias_position)

    requested_columns = F.from_json(
        F.lit(json.dumps(column_aliases)), "array<array<string>>"
    )
    return Checkpoint(
        splits.withColumn("names", header_names)
        .withColumn("positions", F.transform(requested_columns, find_position))
        .drop("names"),
        count=F.count("*"),
        doubtful_lines=F.expr(
            "sum(aggregate(stretches, 0L, (total, next) -> total + next.high - next.low + 1))"
        ),
        records_per_line=F.expr("max(returns) + 1"),
        unclosed=F.expr("min(IF(unclosed, file, NULL))"),
        broken_headers=F.bool_or(csv_text.ends_inside_quotes(F.col("header"))),
        incomplete=F.expr(
            "min(IF(array_contains(positions, 0), struct(file, positions), NULL))"
        ),
    )


def _merge_multiline_records(lines: DataFrame, splits: Checkpoint) -> DataFrame:
    """Number the lines and merge those separated by a line feed inside a quoted field."""
    split_metadata = (
        F.broadcast(splits.rows)
        if splits["count"] <= _MAX_BROADCAST_SPLITS
        else splits.rows
    )
    lines = lines.join(split_metadata, ["file", "split"]).selectExpr(
        "row + shift AS line",
        "value",
        "first_line",
        "continues",
        *_FILE_METADATA_COLUMNS,
    )
    if not splits["doubtful_lines"]:
        return lines
    if splits["doubtful_lines"] <= _BROADCAST_LINES:
        candidate_ranges = splits.rows.selectExpr("shift", "inline(stretches)")
        candidate_lines = F.broadcast(
            candidate_ranges.selectExpr(
                "explode(sequence(low + shift, high + shift)) AS line"
            )
        )
        complete_lines = lines.join(candidate_lines, "line", "left_anti")
        fragments = _with_record_starts(
            lines.join(candidate_lines, "line", "left_semi")
        )
    else:
        lines = _with_record_starts(lines)
        is_fragment = F.expr("begins_inside OR ends_inside")
        complete_lines = lines.filter(~is_fragment)
        fragments = lines.filter(is_fragment)
    merged_records = fragments.groupBy("began", *_FILE_METADATA_COLUMNS).agg(
        F.expr(r"array_join(sort_array(collect_list(struct(line, value))).value, '\n')")
    )
    return complete_lines.select("line", *_FILE_METADATA_COLUMNS, "value").union(
        merged_records
    )


def _with_record_starts(lines: DataFrame) -> DataFrame:
    """Add each line's quote state and the first line number of its record (`began`)."""
    split_window = Window.partitionBy("first_line").orderBy("line")
    record_start = F.coalesce(
        F.max(F.expr("IF(begins_inside, NULL, line)")).over(split_window), "continues"
    )
    return _with_quote_state(
        _with_quote_transitions(lines), split_window, F.isnotnull("continues")
    ).withColumn("began", record_start)
