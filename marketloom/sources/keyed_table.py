"""A merge-on-read Parquet table that supports upserts and deletes without full rewrites."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import BooleanType, IntegerType, StructType

from marketloom.sources.files import StoragePath
from marketloom.sources.workspace import measured

_FULL = "full"
_CHANGES = "changes"
_CHANGE_FIELDS = StructType().add("_commit", IntegerType()).add("_live", BooleanType())


class _Commit(NamedTuple):
    number: int
    kind: str
    label: str
    generation: int


class KeyedTable:
    """A table with one row per key, stored as a full snapshot followed by delta commits.

    A merge writes only the changed rows. Commits are atomic: a data directory becomes visible only
    once its empty marker file exists, so readers never see a partial merge even if the writer
    fails. Each snapshot starts a new generation of markers in its own directory, and only the
    latest generation is listed. Concurrent writers are not supported.

    Args:
        key: The primary key columns. They must not be null.
        compact_after: The number of merges after which the table is compacted into a new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        compact_after: int = 50,
    ):
        self.folder = folder
        self.key = list(key)
        self._spark = spark
        self._root = StoragePath(spark, folder)
        self._compact_after = compact_after
        self._schemas: dict[int, StructType] = {}
        self._known_generation = 0

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._current())

    def last_label(self) -> str:
        """Return the label of the latest labeled commit, or an empty string if there is none."""
        return next(
            (commit.label for commit in reversed(self._current()) if commit.label), ""
        )

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current version of the table. Later commits do not affect the result.

        Args:
            matching: Values of some or all key columns to filter by. If Spark estimates this
                DataFrame is small enough to broadcast, the table is filtered without a shuffle.
        """
        commits = self._current()
        if not commits:
            raise FileNotFoundError(
                f"No table has been stored at {self._root.location}"
            )
        return self._read(commits, matching)

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table with ``df`` by committing a new snapshot."""
        last_commit = max(self._current(), default=_Commit(0, _FULL, "", -1))
        commit = _Commit(
            last_commit.number + 1, _FULL, label, last_commit.generation + 1
        )
        self._write(df, commit)
        self._schemas = {commit.number: df.schema}

    def merge(
        self, upserts: DataFrame, deletes: DataFrame | None = None, label: str = ""
    ) -> None:
        """Atomically delete the keys in ``deletes`` and then apply ``upserts``.

        For idempotent writes, pass a ``label`` and check :meth:`last_label` before
        merging.
        """
        self._merge(self._current(), upserts, deletes, label)

    def update(
        self,
        batch_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        label: str = "",
    ) -> None:
        """Combine a batch (one row per key) with the existing rows and upsert the result.

        ``merge_fn`` receives the batch with an extra struct column, ``stored``, which holds the
        existing values of the batch's non-key columns and is null for new keys.
        """
        commits = self._current()
        stored_struct = struct(batch_df.drop(*self.key).columns).alias("stored")
        with measured(batch_df) as batch_df:
            stored_df = (
                self._read(commits, batch_df.select(self.key))
                if commits
                else batch_df.limit(0)
            )
            joined_df = batch_df.join(
                stored_df.select(*self.key, stored_struct), self.key, "left"
            )
            self._merge(commits, merge_fn(joined_df).drop("stored"), None, label)

    def compact(self) -> None:
        """Rewrite the current rows as a new snapshot so that reads need no join with deltas."""
        self.replace(self.read(), self.last_label())

    def superseded_folders(self) -> list[str]:
        """List commit directories that new readers no longer need. Cleanup is up to the caller."""
        oldest_active = min((commit.number for commit in self._current()), default=0)
        matches = (re.fullmatch(r"commit-(\d+)", name) for name in self._root.names())
        return [
            (self._root / m[0]).location
            for m in matches
            if m and int(m[1]) < oldest_active
        ]

    def _current(self) -> list[_Commit]:
        """Return the latest snapshot commit and all subsequent delta commits."""
        generation = self._newest_generation()
        names = self._markers(generation).names()
        # A writer may have failed after creating the directory but before writing its marker.
        if generation and not names:
            generation -= 1
            names = self._markers(generation).names()
        markers = (name.split("-", 2) for name in names)
        commits = [
            _Commit(int(number), kind, label, generation)
            for number, kind, label in markers
        ]
        snapshot_indices = [
            i for i, commit in enumerate(commits) if commit.kind == _FULL
        ]
        return commits[snapshot_indices[-1] :] if snapshot_indices else []

    def _newest_generation(self) -> int:
        """Find the latest generation by exponential search, avoiding a directory listing."""
        generation, step = self._known_generation, 1
        while step:
            if self._markers(generation + step).exists():
                generation, step = generation + step, step * 2
            else:
                step //= 2
        self._known_generation = generation
        return generation

    def _markers(self, generation: int) -> StoragePath:
        return self._root / (f"_commits-{generation:09}" if generation else "_commits")

    def _folder(self, commit: _Commit) -> StoragePath:
        return self._root / f"commit-{commit.number:09}"

    def _read(self, commits: list[_Commit], matching: DataFrame | None) -> DataFrame:
        def read_commits(
            schema: StructType | None, *selected_commits: _Commit
        ) -> DataFrame:
            reader = self._spark.read.schema(schema) if schema else self._spark.read
            df = reader.parquet(
                *[self._folder(commit).pattern for commit in selected_commits]
            )
            if matching is None:
                return df
            return df.join(matching, matching.columns, "left_semi").select(df.columns)

        snapshot, *deltas = commits
        base_df = read_commits(self._schemas.get(snapshot.number), snapshot)
        if not deltas:
            return base_df

        changes_df = read_commits(
            StructType([*base_df.schema, *_CHANGE_FIELDS]), *deltas
        )
        values = struct(
            "_live", *[name for name in base_df.columns if name not in self.key]
        )
        latest_df = (
            changes_df.groupBy(*self.key)
            .agg(max_by(values, struct("_commit", "_live")).alias("_latest"))
            .select(*self.key, "_latest.*")
            .filter("_live")
        )
        unchanged_df = base_df.join(changes_df, self.key, "left_anti")
        return unchanged_df.select(base_df.columns).union(
            latest_df.select(base_df.columns)
        )

    def _merge(
        self,
        commits: list[_Commit],
        upserts: DataFrame,
        deletes: DataFrame | None,
        label: str,
    ) -> None:
        if not commits:
            self.replace(upserts, label)
            return
        commit = _Commit(
            commits[-1].number + 1, _CHANGES, label, commits[-1].generation
        )
        changes_df = upserts.withColumn("_live", lit(True))
        if deletes is not None:
            tombstones_df = deletes.select(*self.key, lit(False).alias("_live"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._write(changes_df.withColumn("_commit", lit(commit.number)), commit)
        if len(commits) >= self._compact_after:
            self.compact()

    def _write(self, df: DataFrame, commit: _Commit) -> None:
        if not re.fullmatch(r"[\w-]*", commit.label):
            raise ValueError(
                f"A label holds only letters, digits, _ and -, not {commit.label!r}"
            )
        df.write.parquet(self._folder(commit).location, mode="overwrite")
        marker_name = f"{commit.number:09}-{commit.kind}-{commit.label}"
        (self._markers(commit.generation) / marker_name).write_text("", overwrite=False)
