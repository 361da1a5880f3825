"""Archive maintenance: importing, compacting, sampling and updating monthly counts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtally.operators import increments
from threadtally.operators.activity import format_month_labels, monthly_counts
from threadtally.operators.frames import union_all
from threadtally.operators.history import summarize_compaction
from threadtally.operators.threads import sample_threads
from threadtally.operators.versions import with_stamps
from threadtally.schemas import COUNTS_SCHEMA, ENTITIES, SOURCE_COLUMN, Entity, Tables
from threadtally.session import run_concurrently
from threadtally.sources.archive import Archive
from threadtally.sources.locations import Location
from threadtally.sources.scratch import materialize
from threadtally.sources.tables import Table


def import_table(df: DataFrame, entity: Entity, archive_dir: str) -> DataFrame:
    """Import external rows into an archive, creating it if needed, and return the rows added.

    Imported rows rank as older than any other write, so they never overwrite a collected row.
    """
    key = F.coalesce(
        entity.key, F.raise_error(f"cannot import a row without {entity.key}")
    )
    archive = Archive.create(df.sparkSession, archive_dir)
    import_df = with_stamps(df.select(*entity.fields).withColumn(entity.key, key))
    filtered_df = archive.admit(entity, import_df)
    return archive.table(entity).upsert(
        filtered_df.withColumn(SOURCE_COLUMN, F.lit(None).cast("int"))
    )


def compact_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compact each table to its current rows, and return a summary per table and month.

    Readers see the same rows before, during and after compaction, even if the job is interrupted.
    """
    archive = Archive(spark, archive_dir)

    def compact(entity: Entity) -> DataFrame:
        table = archive.table(entity)
        versions_df = table.written_rows()
        table.compact()
        return summarize_compaction(entity, versions_df, table.read())

    steps = (partial(compact, entity) for entity in ENTITIES)
    _, *summaries = run_concurrently(spark, archive.rejects.compact, *steps)
    return union_all(summaries)


def superseded_paths(spark: SparkSession, root_dir: str) -> list[str]:
    """List the paths a retention job may delete from an archive, report or streaming output."""
    root = Location(spark, root_dir)
    table_paths = [root.path, *(f"{root.path}/{name}" for name in root.names())]
    return [
        path
        for table_path in table_paths
        for path in Table(spark, table_path).superseded()
    ]


def sample_archive(
    spark: SparkSession,
    archive_dir: str,
    sample_dir: str,
    fraction: float = 0.1,
    seed: int = 0,
) -> Tables:
    """Write a deterministic sample of complete threads to a separate archive."""
    source = Archive(spark, archive_dir)
    sample = Archive.create(spark, sample_dir)
    if sample.root.absolute() == source.root.absolute():
        raise ValueError("a sample cannot replace the archive that it is drawn from")
    sampled_dfs = map(
        sample.admit, ENTITIES, sample_threads(source.read(), fraction, seed)
    )
    writes = (
        partial(sample.table(e).replace, df) for e, df in zip(ENTITIES, sampled_dfs)
    )
    return Tables(*run_concurrently(spark, *writes))


def update_counts(
    stored: Tables, writes: Tables, counts_dir: str, step: int
) -> DataFrame:
    """Incrementally update the monthly counts of the ``stored`` tables to reflect ``writes``.

    A missing counts table is first computed in full. ``step`` numbers the updates from 1; repeating
    a step leaves the table unchanged. Returns the cells that the step changes.
    """
    table = Table(stored.users.sparkSession, counts_dir, COUNTS_SCHEMA)
    committed_steps = {commit.number for commit in table.commits()}
    if not committed_steps:
        table.replace(format_month_labels(monthly_counts(stored)), step - 1)
    elif step - 1 not in committed_steps:
        raise ValueError(
            f"{counts_dir} is at step {max(committed_steps)}, so step {step} cannot follow"
        )
    counts_df = table.read(before=step)
    deltas = increments.compute_deltas_from_writes(stored, writes)
    changed_cells_df = materialize(increments.get_changed_cells(counts_df, deltas))
    table.replace(increments.merge_cells(counts_df, changed_cells_df), step)
    return changed_cells_df
