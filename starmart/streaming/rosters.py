"""Streaming job that ingests and aggregates roster files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.joins import lookup, filter_by_keys
from starmart.plans.checkpoints import materialize
from starmart.rosters.files import check_headers, read_records
from starmart.sources.versions import AppendTable, KeyedTable
from starmart.streaming.job import StreamJob
from starmart.warehouse.columns import (
    HAS_DIPLOMA,
    PROGRESS,
    TEXT_SCHEMA,
    parse_for_reporting,
)


class RosterTotals(StreamJob):
    """Maintain running totals per country and track over roster files, deduplicated by content.

    `files` logs every file with its content hash and any missing headers. `records` holds the
    raw records of accepted files, excluding duplicate deliveries.
    """

    _FILE = ("digest", "file_id", "file_name")
    _GROUP = ("country", "track_name")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.files = AppendTable(
            spark,
            f"{folder}/files",
            "digest STRING, file_id BIGINT, file_name STRING, encoding STRING, has_bom BOOLEAN, "
            "missing_required ARRAY<STRING>, missing_other ARRAY<STRING>, accepted BOOLEAN",
        )
        self.records = AppendTable(
            spark,
            f"{folder}/records",
            f"file_id BIGINT, record_no BIGINT, {TEXT_SCHEMA}",
        )
        self._totals = KeyedTable(
            spark,
            f"{folder}/totals",
            "country STRING, track_name STRING, "
            "record_count BIGINT, file_count BIGINT, diplomas BIGINT, progress DOUBLE",
            self._GROUP,
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        hashed_files = batch.withColumn("digest", F.sha2("file_bytes", 256))
        header_report = materialize(
            check_headers(hashed_files, keep=self._FILE).distinct()
        )
        seen_files = materialize(
            filter_by_keys(
                self.files.read(before=version), header_report.select("digest")
            )
        )
        self.files.append(
            lookup(header_report, seen_files, self._FILE, "left_anti"), version
        )

        earliest_file = F.min(F.struct("received_at", "file_id", "file_bytes")).alias(
            "file"
        )
        new_files = (
            hashed_files.groupBy("digest")
            .agg(earliest_file)
            .join(seen_files, "digest", "left_anti")
            .select("file.*")
        )
        records = self.records.append(read_records(new_files), version)
        totals = (
            parse_for_reporting(records)
            .groupBy(*self._GROUP)
            .agg(
                F.count("*").alias("record_count"),
                F.count_distinct("file_id").alias("file_count"),
                F.sum(HAS_DIPLOMA).alias("diplomas"),
                F.sum(PROGRESS).alias("progress"),
            )
        )
        self._totals.add(totals, version)

    def result(self) -> DataFrame:
        mean_progress = F.col("progress") / F.col("record_count")
        return (
            self._totals.read()
            .withColumn("mean_progress", mean_progress)
            .drop("progress")
        )
