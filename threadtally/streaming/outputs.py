"""Streaming output tables. Commits are numbered by batch ID, so retries are idempotent."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtally.operators.lookup import lookup_by_key, build_range_filter
from threadtally.operators.versions import get_latest_rows, compute_signed_changes
from threadtally.sources.locations import Location
from threadtally.sources.tables import KeyedTable, Table


def checkpoint_path(output_dir: str) -> str:
    """Return the checkpoint path, located next to the output tables to keep batch IDs in sync."""
    return f"{output_dir}/checkpoint"


@dataclass(frozen=True)
class LiveTable:
    """A keyed output table in which each batch upserts only the rows it changes.

    A batch deletes a key by writing a tombstone: a row that fails the SQL predicate ``is_present``.
    Tombstones are hidden from readers and dropped during compaction. Lookups use the sort column
    ``sorted_by``, which defaults to the last key column.
    """

    name: str
    schema: str
    key: Sequence[str]
    is_present: str = "true"
    sorted_by: str | None = None

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Return the current rows as of the latest batch."""
        if not Location(spark, checkpoint_path(output_dir)).exists():
            raise FileNotFoundError(f"no stream has run in {output_dir}")
        return (
            self._table(spark, output_dir)
            .read()
            .where(self.is_present)
            .drop("batch_id")
        )

    def touched_by(
        self,
        df: DataFrame,
        output_dir: str,
        before: int,
        on: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return the latest rows prior to batch ``before`` that match ``df`` by key or ``on``."""
        table = self._table(df.sparkSession, output_dir)
        versions = _lookup_stored_rows(table, df, on or self.key, before)
        return (
            get_latest_rows(versions, table.key, table.order)
            .where(self.is_present)
            .drop("batch_id")
        )

    def update(self, df: DataFrame, output_dir: str, batch_id: int) -> None:
        """Upsert ``df`` unless this batch has already been committed."""
        table = self._table(df.sparkSession, output_dir)
        table.append(
            table.in_ranges(df.withColumn("batch_id", F.lit(batch_id))), batch_id
        )
        table.tidy(lambda current_df: current_df.where(self.is_present))

    def _table(self, spark: SparkSession, output_dir: str) -> KeyedTable:
        path = f"{output_dir}/{self.name}"
        schema = f"{self.schema}, batch_id bigint"
        return KeyedTable(
            spark, path, schema, self.key, ["batch_id"], sorted_by=self.sorted_by
        )


@dataclass(frozen=True)
class ChangelogTable:
    """A keyed table stored as a changelog: weight 1 inserts a row and -1 retracts a superseded one.

    Summing the weights of a group gives its current row count without first resolving the latest
    version of every key. Entries are sorted by the last key column. If ``group_by`` is set, a
    second copy is sorted by that column, so lookups on either column skip most of the table.
    """

    name: str
    schema: str
    key: Sequence[str]
    group_by: str | None = None

    def entries(self, df: DataFrame, output_dir: str, before: int) -> DataFrame:
        """Return changelog entries prior to batch ``before`` for at least the groups in ``df``."""
        table = self._table(df.sparkSession, output_dir, self.group_by)
        return table.read(before).where(build_range_filter(df, self.group_by))

    def touched_by(self, df: DataFrame, output_dir: str, before: int) -> DataFrame:
        """Return the latest rows prior to batch ``before`` that match ``df`` by key."""
        entries = _lookup_stored_rows(
            self._table(df.sparkSession, output_dir), df, self.key, before
        )
        return self._winners(entries).drop("weight")

    def book(self, versions: DataFrame, output_dir: str, batch_id: int) -> DataFrame:
        """Append the signed changes for a batch of row versions and return those entries."""
        existing_df = self.touched_by(versions, output_dir, before=batch_id)
        changes = compute_signed_changes(existing_df, versions, self.key)
        for sort_column in dict.fromkeys([None, self.group_by]):
            table = self._table(versions.sparkSession, output_dir, sort_column)
            changes = table.append(table.in_ranges(changes), batch_id)
            table.tidy(self._winners)
        return changes

    def _winners(self, entries: DataFrame) -> DataFrame:
        return get_latest_rows(entries.where(F.col("weight") == 1), self.key)

    def _table(
        self, spark: SparkSession, output_dir: str, sort_column: str | None = None
    ) -> Table:
        schema = f"{self.schema}, seq bigint, pos int, weight int"
        name = f"{self.name}_by_{sort_column}" if sort_column else self.name
        return Table(
            spark, f"{output_dir}/{name}", schema, sorted_by=sort_column or self.key[-1]
        )


def _lookup_stored_rows(
    table: Table, df: DataFrame, key: Sequence[str], before: int
) -> DataFrame:
    """Return all rows written prior to batch ``before`` that match ``df`` on ``key``."""
    stored_df = table.written_rows(before)
    return (
        lookup_by_key(stored_df, df, key, table.sorted_by)
        if table.live_commits(before)
        else stored_df
    )
