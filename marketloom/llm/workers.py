"""Utilities for running Arrow and NumPy code inside Spark tasks."""

import io
import zipfile
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from marketloom.sources.files import StoragePath
from marketloom.sources.workspace import create_scratch_dir

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 2 << 20
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = "marketloom-workers.zip"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the session's Python workers and limit the Arrow batch size.

    Text processing uses many times the input size in memory, so batches are capped at 2 MiB unless
    the session already configures a limit. If the package was imported from an archive, it was
    distributed through ``--py-files`` and is already on the workers.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _ARROW_BATCH_BYTES)
    sc = spark.sparkContext
    if not _PACKAGE_DIR.is_dir() or any(
        name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
    ):
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in _PACKAGE_DIR.rglob("*.py"):
            name = module_path.relative_to(_PACKAGE_DIR.parent).as_posix()
            archive.writestr(name, module_path.read_bytes())
    archive_path = (
        StoragePath(spark, create_scratch_dir(spark, "library")) / _ARCHIVE_NAME
    )
    archive_path.write_bytes(zip_buffer.getvalue())
    sc.addPyFile(archive_path.location)


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and their offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at the given byte offsets into an Arrow binary array, without copying it."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_bytes_array(values: pa.Array) -> np.ndarray:
    """Convert strings to a NumPy array of ``bytes`` objects, treating nulls as empty."""
    return values.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def iter_slices(count: int, batch_size: int) -> Iterator[slice]:
    """Yield consecutive slices that cover ``count`` items in batches of at most ``batch_size``."""
    return (
        slice(start, min(start + batch_size, count))
        for start in range(0, count, batch_size)
    )
