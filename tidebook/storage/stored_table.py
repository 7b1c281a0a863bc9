"""A versioned Parquet table with atomic batch commits."""

import json
from bisect import bisect_left
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tidebook.storage.files import ManagedDirectory, HadoopPath, join_path

_VERSION_PREFIX = "version=v"


class Commit(NamedTuple):
    """The commit log entry for one batch. ``note`` holds small, JSON-serializable writer metadata."""

    batch: str
    folder: str
    replaces: bool
    note: Any = None


def read_partitions(
    spark: SparkSession, root: str, partition_dirs: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given ``name=value`` partitions of ``root``. Return an empty DataFrame if none are given."""
    if not partition_dirs:
        return spark.range(0).select(
            *[lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
    reader = spark.read.schema(schema).option("basePath", root)
    return reader.parquet(*[join_path(root, name) for name in partition_dirs]).select(
        *schema.names
    )


class VersionedTable:
    """Plain Parquet directories tracked by a commit log with one small numbered file per batch.

    Each batch is written to a new directory and only then committed under ``_commits``. A crash
    therefore never leaves a batch partially applied, and a restarted job can check which batches
    were committed. If two writers race to commit the same version, the second fails.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self._seen: dict[int, Commit] = {}
        self._n_commits = 0
        self._written: list[ManagedDirectory] = []
        schema = schema or self._stored_schema()
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def batches(self) -> list[str]:
        """Return the IDs of the committed batches, oldest first."""
        return [
            self._commit_at(version).batch
            for version in range(1, self._count_commits() + 1)
        ]

    def last_commit(self) -> Commit | None:
        """Return the latest commit, if any. Unlike :meth:`batches`, this does not read the full log."""
        version = self._count_commits()
        return self._commit_at(version) if version else None

    def folders(self) -> list[str]:
        """Return the names of the data directories under ``path`` that make up the current snapshot."""
        return self._in_force(self._count_commits())

    def superseded_folders(self) -> list[str]:
        """Return stale data directories from earlier runs. They are safe to delete if no writer is running."""
        root = HadoopPath(self.spark, self.path)
        retained_dirs = self._needed()
        return [
            name
            for name in root.names()
            if name.startswith(_VERSION_PREFIX) and name not in retained_dirs
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty before the first commit."""
        return read_partitions(self.spark, self.path, self.folders(), self.schema)

    def append(self, df: DataFrame, batch_id: object, note: Any = None) -> None:
        """Append ``df`` to the table."""
        self._apply(df, batch_id, note, replaces=False)

    def replace(self, df: DataFrame, batch_id: object, note: Any = None) -> None:
        """Overwrite the table with ``df``, which may be derived from :meth:`read`.

        The previous snapshot is retained for in-flight readers. Older snapshots are deleted
        if this instance wrote them.
        """
        self._apply(df, batch_id, note, replaces=True)
        retained_dirs = self._needed()
        for directory in [
            directory
            for directory in self._written
            if directory.name not in retained_dirs
        ]:
            directory.remove()
            self._written.remove(directory)

    def _needed(self) -> set[str]:
        version = self._count_commits()
        current_dirs = self._in_force(version)
        return {*current_dirs, *self._in_force(version - len(current_dirs))}

    def _in_force(self, version: int) -> list[str]:
        snapshot_dirs = []
        for commit in map(self._commit_at, range(version, 0, -1)):
            snapshot_dirs.append(commit.folder)
            if commit.replaces:
                break
        return snapshot_dirs[::-1]

    def _stored_schema(self) -> StructType:
        if not (commit := self.last_commit()):
            raise FileNotFoundError(
                f"{self.path} holds no stored table; a new one needs a schema"
            )
        return self.spark.read.parquet(join_path(self.path, commit.folder)).schema

    def _apply(
        self, df: DataFrame, batch_id: object, note: Any, replaces: bool
    ) -> None:
        version = self._count_commits() + 1
        version_dir = ManagedDirectory(self.spark, self.path, _VERSION_PREFIX)
        typed_df = df.selectExpr(
            *[
                f"CAST({c.name} AS {c.dataType.simpleString()}) AS {c.name}"
                for c in self.schema
            ]
        )
        typed_df.write.mode("append").parquet(version_dir.path)
        self._commit(version, Commit(str(batch_id), version_dir.name, replaces, note))
        self._written.append(version_dir)

    def _commit(self, version: int, commit: Commit) -> None:
        temp_file = HadoopPath(
            self.spark, join_path(self.path, "_commits", f"{commit.folder}.draft")
        )
        temp_file.write_text(json.dumps(commit._asdict()))
        temp_file.rename_to(self._commit_file(version))
        self._n_commits = version

    def _count_commits(self) -> int:
        """Find the latest version by exponential search from the last known one, as versions have no gaps."""

        def is_missing(version: int) -> bool:
            return not self._commit_file(version).exists()

        step = 1
        while not is_missing(self._n_commits + step):
            self._n_commits, step = self._n_commits + step, 2 * step
        self._n_commits += bisect_left(
            range(self._n_commits + 1, self._n_commits + step), True, key=is_missing
        )
        return self._n_commits

    def _commit_at(self, version: int) -> Commit:
        if version not in self._seen:
            self._seen[version] = Commit(
                **json.loads(self._commit_file(version).read_text())
            )
        return self._seen[version]

    def _commit_file(self, version: int) -> HadoopPath:
        return HadoopPath(
            self.spark, join_path(self.path, "_commits", f"{version:012d}.json")
        )
