"""Directory operations that DataFrame readers and writers lack, for any Hadoop file system."""

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_committed_outputs(
    spark: SparkSession, parent_dir: str, pattern: str = "*"
) -> list[str]:
    """Return the names of immediate subdirectories that match `pattern` and have a `_SUCCESS` marker."""
    fs, marker_glob = _resolve_hadoop_path(
        spark, f"{escape_glob(parent_dir)}/{pattern}/_SUCCESS"
    )
    return [
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(marker_glob) or ()
    ]


def mark_committed(spark: SparkSession, output_dir: str) -> None:
    """Atomically mark `output_dir` as committed by creating its `_SUCCESS` marker."""
    fs, marker_path = _resolve_hadoop_path(spark, f"{output_dir}/_SUCCESS")
    fs.create(marker_path, False).close()


class OwnedFolder:
    """A directory that this process created and can therefore safely delete."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._files, self._location = _resolve_hadoop_path(spark, path)
        if self._files.exists(self._location):
            raise FileExistsError(path)
        self._files.mkdirs(self._location)

    def remove(self) -> None:
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._location)
