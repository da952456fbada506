"""Helpers for running NumPy code inside Spark tasks on Arrow batches of bounded size."""

import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.llm.arrays import run_starts

Columns = Mapping[str, object]

BATCH_BYTES = 4 << 20

_LARGE_GROUP_BYTES = 1 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE = Path(__file__).parents[1]
_shipped_apps: set[str] = set()
_ship_lock = threading.Lock()


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_apps or not _PACKAGE.is_dir():
            return
        archive_path = Path(
            SparkFiles.getRootDirectory(), "outgoing", f"{_PACKAGE.name}-tasks.zip"
        )
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w") as archive:
            for module in sorted(_PACKAGE.rglob("*.py")):
                archive.writestr(
                    module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
                )
        sc.addPyFile(str(archive_path))
        _shipped_apps.add(sc.applicationId)


def _prepare_arrow_execution(spark: SparkSession, schema: str) -> pa.Schema:
    _ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    return to_arrow_schema(StructType.fromDDL(schema))


def _use_system_allocator() -> None:
    """Use the system allocator, since Arrow's default pool retains freed memory that NumPy can't reuse."""
    pa.set_memory_pool(pa.system_memory_pool())


def _release_unused_memory() -> None:
    """Release unused memory so that reused Python workers don't hold on to memory the JVM needs."""
    pa.system_memory_pool().release_unused()


def _record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name]).cast(field.type) for field in schema], schema
    )


def slice_by_bytes(
    batch: pa.RecordBatch, column: str, limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of `batch` with at most `limit` bytes of `column`, not counting each slice's last row."""
    sizes = pc.binary_length(batch[column]).to_numpy()
    starts = run_starts((np.cumsum(sizes) - sizes) // limit)
    for start, end in zip(starts, [*starts[1:], len(sizes)]):
        yield batch.slice(start, end - start)


def map_partitions(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields named arrays, casting them to `schema`."""
    arrow_schema = _prepare_arrow_execution(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _use_system_allocator()
        yield from (
            _record_batch(columns, arrow_schema) for columns in function(batches)
        )
        _release_unused_memory()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sizing_column: str = "text",
    limit: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `function` to batches of about `limit` bytes of `sizing_column`, which must not be null."""
    return map_partitions(
        df,
        lambda batches: (
            function(chunk)
            for batch in batches
            for chunk in slice_by_bytes(batch, sizing_column, limit)
        ),
        schema,
    )


def measure_texts(
    spark: SparkSession,
    text: Column,
    function: Callable[[pa.Array], np.ndarray],
    limit: int = BATCH_BYTES,
) -> Column:
    """Compute a metric for each text in batches of about `limit` bytes. Other columns stay in the JVM."""
    _prepare_arrow_execution(spark, "measure double")

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _use_system_allocator()
        for texts in batches:
            chunks = slice_by_bytes(pa.record_batch({"text": texts}), "text", limit)
            yield pa.array(
                np.concatenate(
                    [function(chunk["text"]) for chunk in chunks], dtype=np.float64
                )
            )
        _release_unused_memory()

    return F.arrow_udf(run, "double")(text)


def map_groups(
    groups: GroupedData, function: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `function` to each group as one batch. The caller must keep group sizes bounded."""
    arrow_schema = _prepare_arrow_execution(groups.session, schema)

    def process_group(group: pa.Table) -> pa.Table:
        _use_system_allocator()
        result = _record_batch(
            function(pa.concat_batches(group.to_batches())), arrow_schema
        )
        if group.nbytes > _LARGE_GROUP_BYTES:
            _release_unused_memory()
        return pa.Table.from_batches([result])

    return groups.applyInArrow(process_group, schema)
