"""A job's output directory: plain Parquet, CSV and text files at fixed paths, committed atomically.

A commit writes to ``_staged``, then creates a single marker file listing the renames that publish its outputs.
If publishing is interrupted, the next writer completes the renames, so a failure at any point leaves either the
old state or the new one. A single writer is assumed. Spark handles schema inference and partition pruning.

Replaced files are deleted only if the running application wrote them. Outputs of earlier runs
are archived under ``_superseded`` until their owner deletes them.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from copy import deepcopy
from datetime import date
from functools import partial
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fairfunnel.plans.frames import run_concurrently, union_all
from fairfunnel.plans.layout import (
    FILE_GROUP,
    DAY,
    PARTITION_COLUMNS,
    get_partition_columns,
    is_in_partitions,
    is_on_days,
)
from fairfunnel.sources.csv_files import read_written_csv, write_csv
from fairfunnel.sources.filesystem import Location
from fairfunnel.sources.scratch import (
    PARQUET_CODEC,
    scratch_folder,
    new_scratch_location,
)

REPLACE, APPEND = "replace", "append"
RESTRICTED = "restricted"
STAGED = "_staged"
SUPERSEDED = "_superseded"
MARKER, _NOTES = "_publishing.json", "_notes.json"

# Selects partitions by date or by a predicate on the partition columns. None selects all partitions.
PartitionFilter = Iterable[date] | Column | None


class PublicationPendingError(Exception):
    """Raised when a writer is still publishing a commit, or was interrupted while publishing."""


class _LocalCommitPaths(NamedTuple):
    """For a commit made by this process, the paths containing only this process's files and those it replaced."""

    paths: set[str]
    replaced: list[str]


# Keyed by each output directory's latest commit ID. Held in memory so that persisted state never triggers a deletion.
_local_commits: dict[str, _LocalCommitPaths] = {}


def _open(table_dir: Location, schema: StructType | None) -> DataFrame:
    if str(table_dir).endswith(".csv"):
        return read_written_csv(table_dir.spark, [str(table_dir)], schema)
    return (
        table_dir.spark.read.schema(schema) if schema else table_dir.spark.read
    ).parquet(str(table_dir))


class TableSource:
    """Base class for reading named tables, optionally partitioned by day or by key."""

    notes: dict

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        return self.path_of(table) is not None

    def path_of(self, table: str) -> str | None:
        """Return the table's path relative to the output directory, or None if it does not exist."""
        raise NotImplementedError

    def scan(self, table: str) -> DataFrame:
        """Return a table including its partition columns. The result is valid until its files are replaced."""
        raise NotImplementedError

    def read(self, table: str, partition_filter: PartitionFilter = None) -> DataFrame:
        """Read a table or selected partitions, dropping the partition columns."""
        df = self.scan(table)
        if partition_filter is not None:
            df = df.where(
                partition_filter
                if isinstance(partition_filter, Column)
                else is_on_days(partition_filter)
            )
        return df.drop(*PARTITION_COLUMNS)

    def days(self, table: str, candidate_days: Iterable[date]) -> set[date]:
        """Return the candidate days on which the table has rows, or an empty set if the table does not exist."""
        if not self.has(table):
            return set()
        return {
            day
            for (day,) in self.scan(table)
            .where(is_on_days(candidate_days))
            .select(DAY)
            .distinct()
            .collect()
        }


class Outputs(TableSource):
    """A read-only view of an output directory. Opening it raises if a commit is only partially published."""

    def __init__(self, spark: SparkSession, path: str | Location):
        self.spark = spark
        self.root = Location(spark, path)
        self._schemas: dict[str, StructType] = {}
        self._opened: dict[str, DataFrame] = {}
        if (self.root / MARKER).exists():
            self._on_pending_publication()
        self._state = self._read_state()

    def _on_pending_publication(self) -> None:
        raise PublicationPendingError(
            f"{self.root} is being published; if its job has stopped, run it again"
        )

    def _read_state(self) -> dict:
        state_file = self.root / _NOTES
        return (
            json.loads(state_file.read_text())
            if state_file.exists()
            else {"id": "", "n_commits": 0, "notes": {}}
        )

    @property
    def notes(self) -> dict:
        """Progress metadata recorded by jobs."""
        return self._state["notes"]

    @property
    def n_commits(self) -> int:
        return self._state["n_commits"]

    def path_of(self, table: str) -> str | None:
        paths = (
            [table]
            if table.endswith(".csv")
            else [f"{table}.parquet", f"{RESTRICTED}/{table}.parquet"]
        )
        return next((path for path in paths if (self.root / path).exists()), None)

    def tables(self) -> list[str]:
        """Return the names of all published Parquet tables."""
        names = [*self.root.names(), *(self.root / RESTRICTED).names()]
        return sorted(
            name.removesuffix(".parquet") for name in names if name.endswith(".parquet")
        )

    def scan(self, table: str) -> DataFrame:
        if table not in self._opened:
            if (path := self.path_of(table)) is None:
                raise FileNotFoundError(f"{self.root} has no table {table}")
            self._opened[table] = _open(self.root / path, self._schemas.get(table))
        return self._opened[table]

    def read_leftovers(self, table: str) -> DataFrame:
        """Read a table's superseded or unpublished rows from earlier runs."""
        commit_dirs = (
            self.root / f"{prefix}/{name}"
            for prefix in (SUPERSEDED, STAGED)
            for name in (self.root / prefix).names()
        )
        table_dirs = (commit_dir / self.path_of(table) for commit_dir in commit_dirs)
        df = self.read(table)
        paths = [str(table_dir) for table_dir in table_dirs if table_dir.exists()]
        return (
            self.spark.read.schema(df.schema).parquet(*paths, recursiveFileLookup=True)
            if paths
            else df.limit(0)
        )


class Commit(TableSource):
    """The staged writes of one run or batch. Its tables and ``notes`` reflect the post-commit state.

    DataFrames read from it and files in its scratch directory ``work`` are valid only until the commit ends.
    """

    def __init__(self, store: Store, label: str, scratch_dir: Location):
        self.store = store
        self.label = label
        self.work = scratch_dir
        self.number = store.n_commits
        self.id = uuid4().hex
        self.staging = store.root / f"{STAGED}/{self.id}"
        self.notes = deepcopy(store.notes)
        self.written: dict[str, str] = {}
        self.schemas: dict[str, StructType] = {}
        self.retired: set[str] = set()

    def _kept_path(self, table: str) -> str | None:
        return None if (path := self.store.path_of(table)) in self.retired else path

    def path_of(self, table: str) -> str | None:
        return self.written.get(table) or self._kept_path(table)

    def scan(self, table: str) -> DataFrame:
        if table not in self.written:
            return self.store.scan(table)
        staged_df = _open(self.staging / self.written[table], self.schemas[table])
        if not (path := self._kept_path(table)):
            return staged_df
        existing_df = self.store.scan(table)
        overwritten = [
            old_path.removeprefix(f"{path}/")
            for old_path in list(self.retired)
            if old_path.startswith(f"{path}/")
        ]
        return union_all(
            [
                (
                    existing_df.where(~is_in_partitions(existing_df, overwritten))
                    if overwritten
                    else existing_df
                ),
                staged_df,
            ]
        )

    def drop(self, *tables: str) -> None:
        """Mark the published tables to be dropped on commit, ignoring any that do not exist."""
        self.retired.update(
            [path for table in tables if (path := self.store.path_of(table))]
        )

    def _claim(self, table: str, path: str, df: DataFrame, mode: str) -> Location:
        if mode == REPLACE or not self.has(table):
            self.drop(table)
            self.retired.add(path)
        elif self._kept_path(table) and get_partition_columns(
            self.store.scan(table)
        ) != get_partition_columns(df):
            raise ValueError(
                f"cannot append to {table}, which another job has written in a different layout"
            )
        self.written[table], self.schemas[table] = path, df.schema
        return self.staging / path

    def _describe(self, table: str) -> None:
        """Write a Parquet ``_common_metadata`` file for a new table so that it has a schema even when empty."""
        metadata_file = self.staging / f"{self.written[table]}/_common_metadata"
        if self.written[table] in self.retired and not metadata_file.exists():
            buffer = pa.BufferOutputStream()
            pq.write_metadata(to_arrow_schema(self.schemas[table].toNullable()), buffer)
            metadata_file.write_bytes(buffer.getvalue().to_pybytes())

    def write(
        self,
        table: str,
        df: DataFrame,
        mode: str = REPLACE,
        *,
        replacing: Iterable[date | str] = (),
        restricted: bool = False,
    ) -> DataFrame:
        """Overwrite or append to a table, and return the rows read back from staging.

        Output is partitioned by the partition columns in ``df``. An append overwrites the days or partition paths in
        ``replacing``. Once ``restricted``, a table stays under ``restricted/``, which has owner-only permissions;
        on an object store, attach an access policy to that prefix and to the hidden ones.
        """
        restricted = restricted or (self.path_of(table) or "").startswith(
            f"{RESTRICTED}/"
        )
        df = df.drop(FILE_GROUP)
        path = f"{RESTRICTED}/{table}.parquet" if restricted else f"{table}.parquet"
        staged_path = self._claim(table, path, df, mode)
        df.write.parquet(
            str(staged_path),
            "append",
            get_partition_columns(df) or None,
            compression=PARQUET_CODEC,
        )
        self._describe(table)
        self.retired.update(
            [
                f"{path}/{partition if isinstance(partition, str) else f'{DAY}={partition}'}"
                for partition in replacing
            ]
        )
        return _open(staged_path, df.schema).drop(*PARTITION_COLUMNS)

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Overwrite several independent tables concurrently."""
        staged_dfs = run_concurrently(
            self.store.spark, *(partial(self.write, *item) for item in tables.items())
        )
        return dict(zip(tables, staged_dfs, strict=True))

    def sift(
        self,
        df: DataFrame,
        valid_table: str,
        rejected_table: str,
        modes: tuple[str, str] = (REPLACE, REPLACE),
    ) -> None:
        """In a single pass, write rows with empty ``reasons`` to ``valid_table`` and the rest to ``rejected_table``."""
        split_dir = self.staging / f"sifted-{valid_table}"
        target_table = when(col("reasons") == "", valid_table).otherwise(rejected_table)
        df.withColumn("table", target_table).write.parquet(
            str(split_dir), partitionBy="table", compression=PARQUET_CODEC
        )
        for table, mode, table_df in zip(
            (valid_table, rejected_table), modes, (df.drop("reasons"), df), strict=True
        ):
            (split_dir / f"table={table}").make_folder().move_to(
                self._claim(table, f"{table}.parquet", table_df, mode)
            )
            self._describe(table)

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``<name>.csv``, a directory of files in the CSV interchange format."""
        return write_csv(
            df, str(self._claim(f"{name}.csv", f"{name}.csv", df, REPLACE))
        )

    def write_text(self, file_name: str, text: str) -> None:
        """Overwrite a small text file, such as a report."""
        (self.staging / file_name).write_text(text)
        self.retired.add(file_name)
        self.written[file_name] = file_name

    def arrivals(self, path: str) -> Iterator[str]:
        """Yield the staged files and directories under ``path`` that must be renamed to publish it."""
        if path in self.retired or not (self.store.root / path).exists():
            yield path
        else:
            for name in (self.staging / path).names():
                yield from self.arrivals(f"{path}/{name}")


class Store(Outputs):
    """A single-writer output directory. Defaults to a temporary directory on the cluster's shared storage."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.is_temporary = path is None
        super().__init__(
            spark, new_scratch_location(spark) if self.is_temporary else path
        )

    def _on_pending_publication(self) -> None:
        self._finish(json.loads((self.root / MARKER).read_text()))

    def _finish(self, marker: dict) -> None:
        """Apply the renames listed in a commit marker, then remove the marker. Each step is idempotent."""
        commit_id = marker["state"]["id"]
        staging_dir, archive_dir = (
            self.root / f"{prefix}/{commit_id}" for prefix in (STAGED, SUPERSEDED)
        )
        if (
            marker["leaving"]
            and not (cleared_marker := staging_dir / "_cleared").exists()
        ):
            (self.root / SUPERSEDED).make_private_folder()
            for path in marker["leaving"]:
                if (self.root / path).exists():
                    (self.root / path).move_to(archive_dir / path)
            cleared_marker.write_text("")
        if any(path.startswith(f"{RESTRICTED}/") for path in marker["arriving"]):
            (self.root / RESTRICTED).make_private_folder()
        for path in marker["arriving"]:
            if (staging_dir / path).exists():
                (staging_dir / path).move_to(self.root / path)
        (self.root / _NOTES).write_text(json.dumps(marker["state"]), overwrite=True)
        if local_commit := _local_commits.get(commit_id):
            for path in (
                [""]
                if local_commit.replaced == marker["leaving"]
                else local_commit.replaced
            ):
                (archive_dir / path).remove()
        (self.root / MARKER).move_to(staging_dir / "_published.json")
        if local_commit:
            staging_dir.remove()

    @contextmanager
    def commit(self, label: str) -> Iterator[Commit]:
        """Stage writes and publish them atomically, or roll back if the block raises."""
        (self.root / STAGED).make_private_folder()
        with scratch_folder(self.spark) as scratch_dir:
            commit = Commit(self, label, scratch_dir)
            try:
                yield commit
                if self._read_state()["id"] != self._state["id"]:
                    raise FileExistsError(
                        f"another writer has published to {self.root} in the meantime"
                    )
            except Exception:
                commit.staging.remove()
                raise
        self._publish(commit)

    def _publish(self, commit: Commit) -> None:
        marker = {
            "state": {
                "id": commit.id,
                "n_commits": commit.number + 1,
                "notes": commit.notes,
            },
            "leaving": sorted(
                path for path in commit.retired if (self.root / path).exists()
            ),
            "arriving": [
                staged_path
                for path in sorted(commit.written.values())
                for staged_path in commit.arrivals(path)
            ],
        }
        staged_marker = commit.staging / MARKER
        staged_marker.write_text(json.dumps(marker))
        owned_paths = _local_commits.get(
            self._state["id"], _LocalCommitPaths(set(), [])
        ).paths
        table_roots = {
            path: "".join(path.partition(".parquet")[:2]) for path in marker["leaving"]
        }
        replaced_paths = [
            path
            for path in marker["leaving"]
            if path in owned_paths or table_roots[path] in owned_paths
        ]
        _local_commits[commit.id] = _LocalCommitPaths(
            owned_paths | commit.retired, replaced_paths
        )
        staged_marker.move_to(self.root / MARKER)
        _local_commits.pop(self._state["id"], None)
        self._state, self._schemas = marker["state"], self._schemas | commit.schemas
        self._opened = {
            table: df
            for table, df in self._opened.items()
            if table not in commit.written
        }
        self._finish(marker)

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a single table in its own commit and read it back."""
        with self.commit(table) as commit:
            commit.write(table, df)
        return self.read(table)
