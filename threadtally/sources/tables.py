"""Parquet tables with atomic commits.

Each write goes to a new subfolder and becomes visible only once a marker with that folder's name
exists in ``_commits``. An interrupted write therefore leaves the table unchanged, and a DataFrame
keeps reading the snapshot it was created from. This does not rely on atomic renames.

Files are never overwritten. ``superseded`` lists the paths a retention job may delete. A table
supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from copy import copy
from functools import reduce
from operator import or_
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadtally.operators.frames import semi_join, empty_df
from threadtally.operators.lookup import lookup_by_key
from threadtally.operators.versions import get_latest_rows, filter_newer_rows
from threadtally.schemas import ARRIVAL_COLUMNS, JSON_TIMESTAMP_OPTIONS, to_ddl
from threadtally.sources.locations import Location, ManagedFolder

COMMITS_BEFORE_COMPACTION = 16
COMPACTION_THRESHOLD = 0.2

_COMMITS_FOLDER = "_commits"
_COMMIT_FOLDER_PATTERN = re.compile(r"\d+-(full|more|since\d+)-[0-9a-f]{32}")
# Keep pages small: a lookup reads whole pages, plus the dictionary of every column it accesses.
_LOOKUP_WRITE_OPTIONS = {
    "parquet.page.row.count.limit": 1_000,
    "parquet.dictionary.page.size": 2**16,
}
_ALL_COMMITS = -1


class Commit(NamedTuple):
    """A completed write that covers and supersedes all commits from ``first`` to ``number``."""

    number: int
    first: int
    folder: str

    @classmethod
    def parse(cls, folder: str) -> Commit:
        number, kind, _ = folder.split("-")
        first = {"full": _ALL_COMMITS, "more": number}.get(
            kind, kind.removeprefix("since")
        )
        return cls(int(number), int(first), folder)

    @property
    def full(self) -> bool:
        """Whether the commit is a full snapshot of the table."""
        return self.first == _ALL_COMMITS


class Table:
    """A table that supports appends and full replacement.

    Commits are numbered consecutively unless the caller passes a ``number``, such as a streaming
    batch ID. Repeating a write with the same number is a no-op, so retries are idempotent. ``base``
    is a plain Parquet table that provides the initial rows. Files are sorted by ``sorted_by`` so
    that ``lookup_by_key`` can skip most of the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        base: str | None = None,
        sorted_by: str | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, path)
        self.schema = schema
        self.base = base
        self.sorted_by = sorted_by

    def create(self) -> None:
        """Create the table if it does not exist, preserving any existing rows."""
        (self.root / _COMMITS_FOLDER).make_folder()

    def widened(self, fields: Mapping[str, str]) -> Self:
        """Return a copy with ``fields`` added to its schema. Missing columns are read as null."""
        extended_table = copy(self)
        extended_table.schema = f"{self.schema}, {to_ddl(fields)}"
        return extended_table

    def commits(self) -> list[Commit]:
        markers = filter(
            _COMMIT_FOLDER_PATTERN.fullmatch, (self.root / _COMMITS_FOLDER).names()
        )
        return sorted(
            map(Commit.parse, markers),
            key=lambda commit: (commit.number, -commit.first),
        )

    def live_commits(self, before: int | None = None) -> list[Commit]:
        """Return the commits in the current snapshot, or in the one preceding commit ``before``."""
        live = []
        for commit in reversed(self.commits()):
            if before is None or commit.number < before:
                live.append(commit)
                before = commit.first
        return live[::-1]

    def version(self) -> int:
        """Return a version number that increases on every data change, or 0 if there are no commits."""
        return max((commit.number + 1 for commit in self.commits()), default=0)

    def paths(self) -> list[str]:
        """Return the Parquet folders of the current snapshot, for external readers."""
        return self._paths(self.live_commits())

    def written_rows(self, before: int | None = None) -> DataFrame:
        """Return the rows of all live commits, including superseded row versions."""
        return self._scan(self._paths(self.live_commits(before)))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding commit ``before``."""
        return self.written_rows(before)

    def append(self, rows: DataFrame, number: int | None = None) -> DataFrame:
        """Append ``rows`` and return them as read back from storage."""
        return self._commit(rows, number, "more")

    def replace(self, rows: DataFrame, number: int | None = None) -> DataFrame:
        """Replace the table's contents with ``rows`` and return them as read back from storage."""
        return self._commit(rows, number, "full")

    def in_ranges(self, rows: DataFrame) -> DataFrame:
        """Range-partition by ``sorted_by``, salting with a row hash so hot keys span several files."""
        if not self.sorted_by:
            return rows
        return rows.repartitionByRange(self.sorted_by, F.xxhash64(*rows.columns))

    def compact(
        self, transform: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> None:
        """Apply ``transform`` and rewrite the table as one commit. No-op if nothing was appended."""
        if delta_commits := self._appended():
            latest_number = delta_commits[-1].number
            self.replace(
                self.in_ranges(transform(self.read(before=latest_number + 1))),
                latest_number,
            )

    def needs_compaction(self) -> bool:
        """Return whether the delta commits meet both the count and relative size thresholds.

        The size threshold bounds write amplification by keeping compaction cost proportional to
        the data written, so small batches do not cause repeated rewrites of a large table.
        """
        delta_commits = self._appended()
        if len(delta_commits) <= COMMITS_BEFORE_COMPACTION:
            return False
        oldest_commit = self.live_commits()[0]
        delta_bytes = sum(map(self._size, delta_commits))
        if oldest_commit.full:
            snapshot_bytes = self._size(oldest_commit)
        else:
            snapshot_bytes = Location(self.spark, self.base).size() if self.base else 0
        return delta_bytes >= COMPACTION_THRESHOLD * (snapshot_bytes + delta_bytes)

    def tidy(
        self, transform: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> None:
        """Limit the live commit count: run a full compaction if due, else merge the latest commits.

        This minor compaction includes an older commit only if it is no larger than the newer ones
        combined, so a row is rewritten about once each time its commit doubles in size.
        """
        delta_commits = self._appended()
        if len(delta_commits) <= COMMITS_BEFORE_COMPACTION:
            return
        if self.needs_compaction():
            self.compact(transform)
            return
        sizes = list(map(self._size, delta_commits))
        start = COMMITS_BEFORE_COMPACTION // 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        rows = self._fold(self._scan(list(map(self._path, delta_commits[start:]))))
        self._commit(
            self.in_ranges(rows),
            delta_commits[-1].number,
            f"since{delta_commits[start].first}",
        )

    def superseded(self) -> list[str]:
        """List the markers and folders that new readers do not use, including uncommitted writes.

        Delete them only while no job is using the table, and not between a failure and its retry.
        """
        live_folders = {commit.folder for commit in self.live_commits()}
        return [
            f"{parent.path}/{name}"
            for parent in (self.root / _COMMITS_FOLDER, self.root)
            for name in filter(_COMMIT_FOLDER_PATTERN.fullmatch, parent.names())
            if name not in live_folders
        ]

    def _paths(self, commits: list[Commit]) -> list[str]:
        include_base = self.base and not (commits and commits[0].full)
        return ([self.base] if include_base else []) + [
            self._path(commit) for commit in commits
        ]

    def _path(self, commit: Commit) -> str:
        return f"{self.root.path}/{commit.folder}"

    def _appended(self) -> list[Commit]:
        return [commit for commit in self.live_commits() if not commit.full]

    def _size(self, commit: Commit) -> int:
        """Return a commit's size in bytes, using the value in its marker if present."""
        recorded_size = (self.root / f"{_COMMITS_FOLDER}/{commit.folder}").read_text()
        return (
            int(recorded_size) if recorded_size else (self.root / commit.folder).size()
        )

    def _fold(self, rows: DataFrame) -> DataFrame:
        """Return the rows to retain when merging several commits into one."""
        return rows

    def _scan(self, paths: list[str]) -> DataFrame:
        if paths:
            return self._load(paths, self.schema)
        if not self.schema:
            raise FileNotFoundError(f"nothing has been written to {self.root.path}")
        return empty_df(self.spark, StructType.fromDDL(self.schema))

    def _load(self, paths: list[str], schema: StructType | str | None) -> DataFrame:
        return self.spark.read.load(paths, "parquet", schema)

    def _save(self, rows: DataFrame, path: str) -> None:
        if self.sorted_by:
            rows.sortWithinPartitions(self.sorted_by).write.options(
                **_LOOKUP_WRITE_OPTIONS
            ).parquet(path)
        else:
            rows.write.parquet(path)

    def _has_rows(self, folder: Location) -> bool:
        files = (folder / name for name in folder.names() if name.endswith(".parquet"))
        return any(file.parquet_rows() for file in files)

    def _commit(self, rows: DataFrame, number: int | None, kind: str) -> DataFrame:
        commits = self.commits()
        for commit in commits:
            if commit.number == number and f"-{kind}-" in commit.folder:
                return self._scan([self._path(commit)])
        # Keep an empty commit only if it records the schema, a batch ID or a table reset.
        skip_if_empty = bool(commits) and number is None and kind == "more"
        if number is None:
            number = commits[-1].number + 1 if commits else 0
        if self.schema:
            rows = rows.to(StructType.fromDDL(self.schema))

        folder = ManagedFolder(self.root, f"{number:010d}-{kind}")
        self._save(rows, folder.path)
        written_df = self._load([folder.path], rows.schema)
        if skip_if_empty and not self._has_rows(folder):
            folder.remove()
            return empty_df(self.spark, written_df.schema)
        (self.root / f"{_COMMITS_FOLDER}/{folder.name}").write_text(str(folder.size()))
        return written_df


class JsonTable(Table):
    """A table stored as JSON Lines with explicit nulls and UTC timestamps. Requires a schema."""

    def _load(self, paths: list[str], schema: StructType | str | None) -> DataFrame:
        read_options = {"mode": "FAILFAST", "maxStringLen": 2**31 - 1}
        return self.spark.read.load(
            paths, "json", schema, **JSON_TIMESTAMP_OPTIONS, **read_options
        )

    def _save(self, rows: DataFrame, path: str) -> None:
        rows.write.save(path, "json", ignoreNullFields=False, **JSON_TIMESTAMP_OPTIONS)

    def _has_rows(self, folder: Location) -> bool:
        return not self._scan([folder.path]).isEmpty()


class KeyedTable(Table):
    """A merge-on-read table whose current row for each key is the latest by the ``order`` columns.

    Write cost is proportional to the number of new rows. Reads merge the commits and need no
    shuffle once the table is compacted. Rows passed to ``replace`` must have unique keys. Keys in
    the ``hidden`` table are soft-deleted and have no current row.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        order: Sequence[str] = ARRIVAL_COLUMNS,
        base: str | None = None,
        sorted_by: str | None = None,
        hidden: Table | None = None,
    ):
        super().__init__(spark, path, schema, base, sorted_by or key[-1])
        self.key = list(key)
        self.order = list(order)
        self.hidden = hidden

    def version(self) -> int:
        return super().version() + (self.hidden.version() if self.hidden else 0)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row per key, optionally from the snapshot preceding commit ``before``."""
        rows = self._merged(self.live_commits(before))
        return (
            rows.join(self.hidden.read(), self.key, "left_anti")
            if self.hidden
            else rows
        )

    def all_versions(self) -> DataFrame:
        """Return all row versions. ``in_base`` flags base rows, which any other version supersedes."""
        paths = self.paths()
        base_df = self._scan([path for path in paths if path == self.base])
        committed_df = self._scan([path for path in paths if path != self.base])
        return base_df.withColumn("in_base", F.lit(True)).unionByName(
            committed_df.withColumn("in_base", F.lit(False))
        )

    def upsert(self, versions: DataFrame) -> DataFrame:
        """Upsert rows that are new or newer than the stored version, and return the rows written."""
        latest_df = get_latest_rows(versions, self.key, self.order)
        if commits := self.live_commits():
            committed_df = self._scan(list(map(self._path, commits)))
            if any(not versions.schema[name].nullable for name in self.order):
                committed_df = self._stamped(committed_df)
            existing_df = lookup_by_key(committed_df, versions, self.key)
            return self.append(
                filter_newer_rows(latest_df, existing_df, self.key, self.order)
            )
        return self.append(latest_df) if self.base else self.replace(latest_df)

    def _merged(self, commits: list[Commit]) -> DataFrame:
        """Merge the commits and return the latest row for each key.

        The last full snapshot (the base or the latest full commit) is usually most of the table.
        Only its rows with updated keys take part in the merge. As long as those keys are few enough
        for Spark to broadcast, the remaining rows are not shuffled.
        """
        paths = self._paths(commits)
        delta_paths = [self._path(commit) for commit in commits if not commit.full]
        if not delta_paths:
            return self._scan(paths)
        snapshot_df = self._scan(paths[: -len(delta_paths)])
        versions = self._scan(delta_paths)
        unchanged_df = snapshot_df.join(
            versions.select(self.key).distinct(), self.key, "left_anti"
        )
        if commits[0].full:
            # Unlike base rows, compacted rows can have ordering values that outrank a later write.
            versions = versions.unionByName(
                semi_join(self._stamped(snapshot_df), versions, self.key)
            )
        return get_latest_rows(versions, self.key, self.order).unionByName(unchanged_df)

    def _stamped(self, rows: DataFrame) -> DataFrame:
        """Filter to rows with a non-null ordering value; only these can outrank a write that has one.

        Rows carried over from the base have none, so Parquet statistics let the scan skip them.
        """
        return rows.where(reduce(or_, (F.col(name).isNotNull() for name in self.order)))

    def _fold(self, rows: DataFrame) -> DataFrame:
        return get_latest_rows(rows, self.key, self.order)
