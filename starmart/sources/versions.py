"""Versioned Parquet tables with idempotent writes, stored as one numbered directory per version.

A version is committed once Spark writes its `_SUCCESS` marker. Partial writes are invisible to
readers, and repeating a committed write is a no-op. Each table supports one writer at a time.

Versions are periodically compacted into a span, along with any preceding spans of equal or shorter
length. This keeps both the rewrites per row and the directories per read logarithmic in the number
of versions. Data superseded by a committed span is no longer read and may be expired.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.operators.joins import find_new_rows, lookup, filter_by_keys
from starmart.operators.projection import union_all
from starmart.plans.checkpoints import materialize
from starmart.sources.folders import list_committed_outputs, escape_glob

_VERSION = "version"
# Regardless of cluster defaults, fully overwrite an uncommitted version and write a `_SUCCESS` marker.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


class AppendTable:
    """An append-only table that is the union of all its versions. Versions are numbered consecutively."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        compact_every: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self.compact_every = compact_every
        self.columns = StructType.fromDDL(schema).names

    def next_version(self) -> int:
        return max((part.stop for part in self._parts()), default=0)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its snapshot just prior to version `before`."""
        return self._scan(self._parts(before)).drop(_VERSION)

    def append(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write `df` as `version` (default: the next one) unless it exists, and return its stored rows."""
        parts = self._parts()
        next_version = parts[-1].stop if parts else 0
        version = next_version if version is None else version
        if version > max(next_version, 1):
            raise ValueError(f"{self.path} has no version {version - 1}")
        target_part = range(version, version + 1)
        if version >= next_version:
            self._compact(parts)
            self._write(df.selectExpr(*self.columns), target_part)
        return self._scan([target_part]).drop(_VERSION)

    def lacking(self, df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of `df` that are not in the table, comparing on the columns of `df`."""
        return (
            find_new_rows(materialize(df), self.read(before))
            if self._parts(before)
            else df
        )

    def _parts(self, before: int | None = None) -> list[range]:
        """Return the minimal list of committed spans and single versions covering the table, oldest first."""
        span_bounds = (
            name.split("-")
            for name in list_committed_outputs(self.spark, f"{self.path}/spans")
        )
        spans = [
            range(int(first), int(last) + 1)
            for first, last in span_bounds
            if before is None or int(last) < before
        ]
        parts = []
        for span in sorted(spans, key=lambda span: (span.start, -span.stop)):
            if not parts or span.start >= parts[-1].stop:
                parts.append(span)

        uncompacted_versions = self._versions_from(parts[-1].stop if parts else 0)
        return parts + [
            range(version, version + 1)
            for version in uncompacted_versions
            if before is None or version < before
        ]

    def _versions_from(self, first: int) -> list[int]:
        """List the committed versions starting at `first`, without scanning earlier directories."""
        last = first + self.compact_every + 1
        candidates = ",".join(map(str, range(first, last + 1)))
        dir_names = list_committed_outputs(
            self.spark, self.path, f"{_VERSION}={{{candidates}}}"
        )
        versions = sorted(int(name.removeprefix(f"{_VERSION}=")) for name in dir_names)
        return (
            versions + self._versions_from(last + 1) if last in versions else versions
        )

    def _compact(self, parts: list[range]) -> None:
        parts_to_compact = [part for part in parts if len(part) == 1]
        if len(parts_to_compact) < self.compact_every:
            return
        for span in reversed(parts[: -len(parts_to_compact)]):
            if len(span) > sum(map(len, parts_to_compact)):
                break
            parts_to_compact.insert(0, span)
        self._write(
            self._compacted(parts_to_compact),
            range(parts_to_compact[0].start, parts_to_compact[-1].stop),
        )

    def _compacted(self, parts: Sequence[range]) -> DataFrame:
        return self._clustered(self._scan(parts))

    def _clustered(self, df: DataFrame) -> DataFrame:
        sort_keys = [*self.partition_by, *self._leading(), F.xxhash64(*self.columns)]
        return df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)

    def _leading(self) -> Sequence[str]:
        """Return the sort columns used during compaction."""
        return self.columns[:1]

    def _write(self, df: DataFrame, part: range) -> None:
        writer = df.write.partitionBy(*self.partition_by).mode("overwrite")
        writer.options(**_WRITE_OPTIONS).parquet(self._folder(part))

    def _scan(self, parts: Sequence[range]) -> DataFrame:
        """Read the given parts, including each row's version number."""
        schema = f"{self.schema}, {_VERSION} BIGINT"

        def read_parts(base_path: str, selected_parts: Sequence[range]) -> DataFrame:
            paths = (escape_glob(self._folder(part)) for part in selected_parts)
            return (
                self.spark.read.schema(schema)
                .option("basePath", base_path)
                .parquet(*paths)
            )

        dfs = [
            read_parts(self._folder(part), [part]) for part in parts if len(part) > 1
        ]
        if uncompacted_parts := [part for part in parts if len(part) == 1]:
            dfs.append(read_parts(self.path, uncompacted_parts))
        return union_all(
            dfs or [self.spark.createDataFrame([], schema).limit(0)]
        ).select(*self.columns, _VERSION)

    def _folder(self, part: range) -> str:
        return (
            f"{self.path}/{_VERSION}={part[0]}"
            if len(part) == 1
            else f"{self.path}/spans/{part[0]}-{part[-1]}"
        )


class KeyedTable(AppendTable):
    """A table with upsert semantics: each version replaces all rows for the keys it contains."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 16,
    ):
        super().__init__(spark, path, schema, compact_every=compact_every)
        self.keys = list(keys)

    def read(
        self, before: int | None = None, touched: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest rows per key, optionally prior to version `before` or only for the keys in `touched`."""
        parts = self._parts(before)
        if touched is None or not parts:
            return self._current(parts).drop(_VERSION)
        return self._newest(
            filter_by_keys(self._scan(parts), touched.select(*self.keys)), parts
        ).drop(_VERSION)

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert `df`, replacing all existing rows for its keys, and return the stored rows."""
        return self.append(df.sortWithinPartitions(*self.keys), version)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        version: int | None = None,
    ) -> None:
        """Apply `merge_fn` to the union of `changes` and the existing rows for its keys, and upsert the result."""
        version = self.next_version() if version is None else version
        existing_df = self.read(before=version, touched=changes)
        self.replace(
            merge_fn(existing_df.union(changes.selectExpr(*self.columns))), version
        )

    def add(self, increments: DataFrame, version: int | None = None) -> None:
        """Add `increments` to the running totals, summing every non-key column."""
        sum_exprs = [
            F.sum(name).alias(name) for name in self.columns if name not in self.keys
        ]

        def sum_by_key(df: DataFrame) -> DataFrame:
            return df.groupBy(*self.keys).agg(*sum_exprs)

        self.merge(materialize(sum_by_key(increments)), sum_by_key, version)

    def _current(self, parts: Sequence[range]) -> DataFrame:
        """Return the latest rows per key. The oldest part holds most of the data, so it is only anti-joined."""
        if len(parts) <= 1:
            return self._scan(parts)
        updates_df = self._scan(parts[1:])
        unchanged_df = lookup(
            self._scan(parts[:1]), updates_df.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged_df.union(self._newest(updates_df, parts[1:]))

    def _newest(self, df: DataFrame, parts: Sequence[range]) -> DataFrame:
        if len(parts) == 1:
            return df
        latest_version = F.max(_VERSION).over(Window.partitionBy(*self.keys))
        return (
            df.withColumn("_newest", latest_version)
            .filter(F.col(_VERSION) == F.col("_newest"))
            .drop("_newest")
        )

    def _compacted(self, parts: Sequence[range]) -> DataFrame:
        return self._clustered(self._current(parts))

    def _leading(self) -> Sequence[str]:
        return self.keys
