"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

from marketloom.sources.files import StoragePath

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Scratch table directories created so far by the stages running on the current thread.
_STAGE_DIRS: ContextVar[list[StoragePath]] = ContextVar("stage_folders")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory configured for intermediate data.

    If none is configured, a local session falls back to a temporary directory; others raise.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketloom-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a unique directory under :func:`get_shared_dir`, deleted on application exit."""
    scratch_dir = (
        StoragePath(spark, get_shared_dir(spark)) / f"{prefix}-{uuid.uuid4().hex}"
    )
    scratch_dir.make_temporary_folder()
    return scratch_dir.location


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, preserving its partitioning."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage as Parquet and read it back.

    Prefer this to :func:`checkpoint` in iterative jobs. A checkpoint inherits its plan's size
    estimate, which each iteration's joins inflate. Files give the optimizer the actual size.
    """
    spark = rows.sparkSession
    scratch_dir = StoragePath(spark, create_scratch_dir(spark, "table"))
    _STAGE_DIRS.get([]).append(scratch_dir)
    return store(rows, scratch_dir / "rows")


def run_stages(
    rows: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the stages in sequence, materializing each output, and return the final result.

    Once a stage's output is written, the previous output and any intermediate scratch tables are
    deleted, so shared storage holds only one stage's tables at a time. Stages must therefore not
    retain scratch tables for later use. The input ``rows`` are never deleted.
    """
    scratch_dirs: list[StoragePath] = []
    token = _STAGE_DIRS.set(scratch_dirs)
    try:
        for stage in stages:
            rows = materialize(stage(rows))
            while len(scratch_dirs) > 1:
                scratch_dirs.pop(0).release_temporary_folder()
    finally:
        _STAGE_DIRS.reset(token)
    return rows


@contextmanager
def measured(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache the DataFrame within the block so that join planning uses its actual size."""
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def store(rows: DataFrame, path: StoragePath) -> DataFrame:
    """Write the DataFrame as Parquet, overwriting any existing table, and read it back."""
    path.require_replaceable()
    rows.write.parquet(path.location, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path.pattern)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows (e.g. coefficients), avoiding Python workers."""
    struct = DataType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
