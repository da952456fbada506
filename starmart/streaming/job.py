"""Shared streaming components: the file source, the micro-batch loop and the event history."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.dates import day_of
from starmart.operators.joins import find_new_rows, key_stats_aggregates
from starmart.plans.checkpoints import scratch_scope
from starmart.sources.versions import AppendTable


def read_file_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Read Parquet files arriving in a directory as a stream with an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under `folder`.

    Each batch derives a new version of every table from the earlier versions. A batch replayed after
    a restart skips the versions it already committed and writes the rest, so it is applied exactly once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def apply(self, batch: DataFrame, version: int) -> None:
        """Apply one micro-batch to the tables. Version 0 is reserved for the initial state."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result table as of the last completed batch."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query at an interval such as "5 minutes", or by default process available input and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.foreachBatch(self._apply_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch, batch_id + 1)


class EventHistory:
    """A deduplicated event log, partitioned by time so that reads can skip unrelated days.

    Days are counted from the Unix epoch. The number of distinct days in a batch is bounded by the calendar.
    """

    _DAYS_PER_PARTITION = 128

    def __init__(self, spark: SparkSession, path: str, schema: str, time_column: str):
        self._table = AppendTable(
            spark, path, f"day INT, {schema}, period INT", partition_by=["period"]
        )
        self._day = F.unix_date(day_of(time_column))

    def days_of(self, events: DataFrame) -> set[int]:
        return {day for (day,) in events.select(self._day).distinct().collect()}

    def on_days(self, days: set[int], before: int | None = None) -> DataFrame:
        """Read the events for the given days, optionally only those stored prior to version `before`."""
        periods = {day // self._DAYS_PER_PARTITION for day in days}
        predicate = f"{_sql_in_predicate('period', periods)} AND {_sql_in_predicate('day', days)}"
        return self._table.read(before).filter(predicate).drop("day", "period")

    def add(self, events: DataFrame, version: int) -> DataFrame:
        """Deduplicate `events`, then append and return those not present in any earlier version.

        `events` is evaluated twice, so it should be cheap to compute.
        """
        new_events = events.distinct()
        if self._table.next_version():
            days, *key_stats = events.agg(
                F.collect_set(self._day), *key_stats_aggregates(events)
            ).first()
            new_events = find_new_rows(
                new_events, self.on_days(set(days), before=version), key_stats
            )
        dated_events = new_events.withColumns(
            {"day": self._day, "period": F.floor(self._day / self._DAYS_PER_PARTITION)}
        )
        return self._table.append(
            dated_events.sortWithinPartitions("period", "day"), version
        ).drop("day", "period")


def _sql_in_predicate(column: str, values: set[int]) -> str:
    return f"{column} IN ({', '.join(map(str, sorted(values)))})" if values else "false"
