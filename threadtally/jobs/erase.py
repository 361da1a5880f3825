"""User erasure, implemented by writing a new archive without the users' data.

The library never deletes input files, so the source directory is left unchanged and still contains
the data to be erased. Point the jobs at the new archive, then delete the source directory.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtally.operators.erasure import find_keys_by_authors, apply_erasures
from threadtally.schemas import ENTITIES, USER, Entity
from threadtally.session import run_concurrently
from threadtally.sources.archive import Archive
from threadtally.sources.tables import Table


def erase_users(users_df: DataFrame, archive_dir: str, target_dir: str) -> Archive:
    """Copy an archive to a new directory, excluding the users in the ``id`` column of ``users_df``.

    Removes their profiles and every post and reply that lists one of them as author, either in its
    current version or in a superseded version not yet removed by compaction. Other users' replies
    to those posts are kept. In the remaining posts, an erased ``user_id`` is set to null.

    The target shares no files with the source archive. It preserves arrival metadata, sources and
    rejects so that ingestion can continue, and enforces this and all earlier erasures on later
    writes. It cannot be read until it is complete. A rerun resumes where the job stopped and
    changes nothing else.
    """
    source, target = (
        Archive(users_df.sparkSession, directory)
        for directory in (archive_dir, target_dir)
    )
    versions = [table.version() for table in source.all_tables()]
    target.erasures.begin(f"{source.root.absolute()} at the table versions {versions}")

    user_ids_df = (
        users_df.select(F.col("id").cast("bigint"))
        .dropna()
        .union(source.erasures.keys(USER))
    )
    is_rerun = bool(target.erasures.purged(USER).commits())
    erased_users_df = _write_if_absent(
        target.erasures.purged(USER), user_ids_df.distinct()
    )
    if is_rerun and not user_ids_df.subtract(erased_users_df).isEmpty():
        raise ValueError(f"{target_dir} was begun with another list; use a new folder")

    def write_to_target(table: Table, df: DataFrame) -> None:
        path = f"{target.root.path}/{table.root.name}"
        _write_if_absent(
            Table(target.spark, path, table.schema, sorted_by=table.sorted_by), df
        )

    def purge(entity: Entity) -> None:
        table = source.table(entity)
        erased_keys_df = erased_users_df
        if entity.actor:
            authored_keys_df = find_keys_by_authors(
                table.written_rows(), entity, erased_users_df
            )
            all_keys_df = authored_keys_df.union(
                source.erasures.keys(entity)
            ).distinct()
            erased_keys_df = _write_if_absent(
                target.erasures.purged(entity), all_keys_df
            )
        write_to_target(
            table, apply_erasures(table.read(), entity, erased_keys_df, erased_users_df)
        )

    steps = (partial(purge, entity) for entity in ENTITIES)
    run_concurrently(
        target.spark,
        partial(write_to_target, source.rejects, source.rejects.read()),
        *steps,
    )
    for source_name in source.sources():
        target.source_number(source_name)
    target.erasures.finish()
    return target


def _write_if_absent(table: Table, df: DataFrame) -> DataFrame:
    """Write ``df`` as the table's first commit unless one exists, and return the stored rows."""
    return table.replace(df, number=0)
