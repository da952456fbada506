"""Size-bounded sharding by extendible hashing (Fagin et al., 1979).

A bucket holds the rows whose key hashes start with its prefix, and is split on the next bit only if
it exceeds the size limit. When rows are added, rows in all other buckets keep their shard.

A prefix is encoded as an integer with a leading sentinel 1 bit. The empty prefix is 1, and the
children of bucket n are 2n and 2n + 1.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.documents import document_id, text_or_empty
from starmart.operators.ordering import add_running_aggregates, sum_before
from starmart.plans.checkpoints import Checkpoint, materialize

_HASH_BITS = 60
_BITS_PER_PASS = 12
_ID_BYTES = 8
# Broadcast threshold. A directory with this many buckets takes tens of megabytes.
_BROADCAST_BUCKETS = 1 << 20


def document_bytes() -> Column:
    """Return the size in bytes of a document's id plus its UTF-8 text."""
    return F.octet_length(text_or_empty()).cast("long") + _ID_BYTES


def _key_hash(key: Column) -> Column:
    """Return the hash of a key, encoded as a full-length prefix."""
    return F.shiftrightunsigned(F.xxhash64(key), 64 - _HASH_BITS).bitwiseOR(
        F.lit(1 << _HASH_BITS)
    )


def _hash_prefix(depth: Column | int) -> Column:
    return F.call_function("shiftright", F.col("address"), _HASH_BITS - F.lit(depth))


@dataclass(frozen=True)
class Shards:
    """`rows` with a `shard` column, and the `directory` of (bucket, depth, n_rows, n_bytes, rows_per_page).

    The directory covers the whole hash space, so it includes empty buckets. A shard name consists of
    the bucket's prefix bits and the page number, e.g. `b0110-0`.
    """

    rows: DataFrame
    directory: DataFrame

    def write(self, path: str) -> DataFrame:
        """Write one file per shard, then the bucket directory, under a new `path`. Return the rows read back."""
        # Bucket ids are nearly consecutive, so unlike hash partitioning this gives each shard its own task.
        shard_id = "bigint(conv('1' || regexp_extract(shard, '[01]*(?=-)', 0), 2, 10)) + bigint(split(shard, '-')[1])"
        n_partitions = 2 * self.directory.count()
        repartitioned = self.rows.repartitionById(
            n_partitions, F.expr(f"int(({shard_id}) % {n_partitions})")
        )
        repartitioned.write.partitionBy("shard").parquet(f"{path}/shards")
        self.directory.write.parquet(f"{path}/directory")
        return self.rows.sparkSession.read.schema(self.rows.schema).parquet(
            f"{path}/shards"
        )


def assign_shards(
    docs: DataFrame,
    max_bytes: int = 32 << 20,
    key: Column | None = None,
    size: Column | None = None,
) -> Shards:
    """Assign rows to shards of at most `max_bytes`. `key` defaults to doc_id and `size` to `document_bytes`.

    Hashing cannot separate rows with the same key. If they exceed the limit together, their bucket is
    split into pages, and a single oversized row gets its own shard. All rows and columns are preserved,
    including nulls and duplicates, except that an existing `shard` column is replaced. Rows with a
    null id are keyed by their text, and an empty input produces one empty bucket.
    """
    key = document_id() if key is None else key
    size = F.zeroifnull(document_bytes() if size is None else size).cast("long")
    directory = Checkpoint(
        _build_directory(
            materialize(
                docs.select(_key_hash(key).alias("address"), size.alias("n_bytes"))
            ),
            max_bytes,
        ),
        buckets=F.count("*"),
        least_depth=F.min("depth"),
        paged=F.count("rows_per_page"),
    )

    # The join key is the prefix at the minimum depth, so each entry lists only the few buckets under it.
    min_depth = directory["least_depth"]
    entries = directory.rows.groupBy(
        F.expr(f"shiftright(bucket, depth - {min_depth})").alias("entry")
    ).agg(F.collect_list(F.struct("bucket", "depth", "rows_per_page")).alias("buckets"))
    if directory["buckets"] <= _BROADCAST_BUCKETS:
        entries = F.broadcast(entries)
    matching_bucket = F.filter(
        "buckets",
        lambda candidate: candidate["bucket"] == _hash_prefix(candidate["depth"]),
    )[0]
    bucketed = (
        docs.select(
            _key_hash(key).alias("address"),
            F.struct("*").dropFields("shard").alias("row"),
        )
        .join(entries, F.col("entry") == _hash_prefix(min_depth))
        .select("row", matching_bucket.alias("own"))
        .select("row", "own.bucket", "own.rows_per_page")
    )

    paged = bucketed.filter("rows_per_page IS NULL").selectExpr(
        "row", "bucket", "0L AS page"
    )
    if directory["paged"]:
        overflow_rows = bucketed.filter("rows_per_page IS NOT NULL")
        overflow_rows = materialize(
            overflow_rows.withColumn("turn", F.monotonically_increasing_id())
        )
        numbered = add_running_aggregates(
            overflow_rows, ["bucket"], ["turn"], before=sum_before(F.lit(1))
        )
        paged = paged.union(
            numbered.selectExpr("row", "bucket", "before DIV rows_per_page")
        )
    return Shards(
        paged.selectExpr(
            "row.*", "concat('b', substr(bin(bucket), 2), '-', page) AS shard"
        ),
        directory.rows,
    )


def _build_directory(row_sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Split buckets until they fit or hold a single hash. Each pass sizes several more levels of oversized buckets."""
    needs_split = (F.col("n_bytes") > max_bytes) & (F.col("lowest") < F.col("highest"))
    aggregates = (
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_bytes").alias("n_bytes"),
        F.max("largest").alias("largest"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )
    pending = row_sizes.selectExpr(
        "*",
        "1L AS n_rows",
        "n_bytes AS largest",
        "address AS lowest",
        "address AS highest",
    )
    stats_per_pass = []
    for depth in range(_BITS_PER_PASS, _HASH_BITS + 1, _BITS_PER_PASS):
        prefix_stats = pending.groupBy(_hash_prefix(depth).alias("cell")).agg(
            *aggregates
        )
        levels = _BITS_PER_PASS - 1 if stats_per_pass else _BITS_PER_PASS
        ancestors = prefix_stats.selectExpr(
            "*", f"explode(sequence(0, {levels})) AS up"
        )
        buckets = materialize(
            ancestors.groupBy(F.expr("shiftright(cell, up)").alias("bucket")).agg(
                *aggregates
            )
        )
        stats_per_pass.append(buckets)
        oversized = buckets.filter(
            needs_split & (F.col("bucket") >= 1 << depth)
        ).select("bucket")
        if oversized.isEmpty():
            break
        pending = pending.join(
            oversized, F.col("bucket") == _hash_prefix(depth), "left_semi"
        )

    bucket_stats = reduce(DataFrame.union, stats_per_pass)
    children = bucket_stats.filter(needs_split).selectExpr(
        "explode(array(2 * bucket, 2 * bucket + 1)) AS bucket"
    )
    leaves = children.union(row_sizes.sparkSession.range(1, 2, numPartitions=1)).join(
        bucket_stats, "bucket", "left"
    )
    return leaves.filter(~F.coalesce(needs_split, F.lit(False))).selectExpr(
        "bucket",
        "length(bin(bucket)) - 1 AS depth",
        "zeroifnull(n_rows) AS n_rows",
        "zeroifnull(n_bytes) AS n_bytes",
        f"IF(n_bytes > {max_bytes} AND n_rows > 1, greatest({max_bytes} DIV largest, 1), NULL) AS rows_per_page",
    )
