"""Directory listing and marker file I/O on any Hadoop-compatible file system (HDFS, S3, local)."""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class StoragePath:
    """A file or directory accessed using the session's Hadoop configuration."""

    spark: SparkSession
    location: str

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self.spark, f"{self.location.rstrip('/')}/{name}")

    @property
    def pattern(self) -> str:
        """The location with glob characters (e.g. ``[``, ``{``, ``*``) escaped for Spark readers."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.location)

    def exists(self) -> bool:
        """Return whether the path exists."""
        file_system, path = self._open()
        return file_system.exists(path)

    def is_file(self) -> bool:
        """Return whether the path exists and is a regular file."""
        file_system, path = self._open()
        return file_system.isFile(path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's direct children, or ``[]`` if it is missing."""
        file_system, path = self._open()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def stamp(self) -> str:
        """Return a fingerprint (file count, size, modification time) for change detection."""
        file_system, path = self._open()
        summary = file_system.getContentSummary(path)
        mtime = file_system.getFileStatus(path).getModificationTime()
        return f"{summary.getFileCount()}/{summary.getLength()}/{mtime}"

    def read_text(self) -> str | None:
        """Return the contents of a small text file, or ``None`` if it does not exist."""
        file_system, path = self._open()
        if not file_system.exists(path):
            return None
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str, overwrite: bool = True) -> None:
        """Write a small text file, creating parent directories as needed."""
        self.write_bytes(text.encode(), overwrite)

    def write_bytes(self, content: bytes, overwrite: bool = True) -> None:
        """Write a small binary file, creating parent directories as needed."""
        file_system, path = self._open()
        stream = file_system.create(path, overwrite)
        try:
            stream.write(content)
        finally:
            stream.close()

    def require_replaceable(self) -> None:
        """Raise ``FileExistsError`` if the path contains anything other than Spark output files.

        An overwrite deletes everything under the path, so this guards against a mistyped output.
        """
        unexpected = [
            name for name in self.names() if not re.match(r"\.?(part-|_)", name)
        ]
        if unexpected:
            raise FileExistsError(
                f"Not replacing {self.location}, which holds {unexpected[0]}"
            )

    def make_temporary_folder(self) -> None:
        """Create a directory that is deleted on application exit. It must not already exist."""
        file_system, path = self._open()
        if file_system.exists(path):
            raise FileExistsError(self.location)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)

    def release_temporary_folder(self) -> None:
        """Delete a directory created by :meth:`make_temporary_folder`. No-op for other paths."""
        file_system, path = self._open()
        if file_system.cancelDeleteOnExit(path):
            file_system.delete(path, True)

    def _open(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def with_fixed_splits(scan_df: DataFrame) -> DataFrame:
    """Pin a file scan's input splits so that its partitioning is the same on every execution.

    Spark otherwise recomputes splits for each query based on the available executors. No data is
    persisted: a retried task re-reads its splits.
    """
    spark, jdf = scan_df.sparkSession, scan_df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.javaRDD(), jdf.schema()), spark
    )


def select_partitions(scan_df: DataFrame, partition_ids: Iterable[int]) -> DataFrame:
    """Prune a scan returned by :func:`with_fixed_splits` to the given partitions.

    Unlike a filter, which would still read the other partitions, this launches no tasks for them.
    """
    spark, jdf = scan_df.sparkSession, scan_df._jdf
    pruning_rdd_cls = getattr(spark._jvm, "org.apache.spark.rdd.PartitionPruningRDD")
    pruned_rdd = pruning_rdd_cls.create(
        jdf.rdd(), spark._jvm.PythonUtils.toSeq(list(partition_ids)).toSet()
    )
    return DataFrame(
        spark._jsparkSession.createDataFrame(pruned_rdd, jdf.schema()), spark
    )


def read_first_file_columns(scan_df: DataFrame) -> list[str] | None:
    """Return the column names in a Parquet scan's first file, or ``None`` if it has no files.

    Reads a single footer, avoiding the Spark job that schema inference would trigger.
    """
    spark = scan_df.sparkSession
    files = scan_df._jdf.inputFiles()
    if not len(files):
        return None
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        spark._jvm.java.net.URI(files[0])
    )
    converter = getattr(
        spark._jvm, "org.apache.parquet.format.converter.ParquetMetadataConverter"
    )
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(
        spark._jsc.hadoopConfiguration(), path, converter.SKIP_ROW_GROUPS
    )
    schema = footer.getFileMetaData().getSchema()
    return [schema.getFieldName(i) for i in range(schema.getFieldCount())]
