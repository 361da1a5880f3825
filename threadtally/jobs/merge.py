"""Merging of collections with independent arrival sequence numbers."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtally.jobs.collect import (
    stage_validated_records,
    write_records_and_rejects,
    assign_source_id,
)
from threadtally.operators.frames import union_all
from threadtally.operators.listing import AGREEMENT_FIELDS, compare_sources
from threadtally.operators.responses import reject_records, get_valid_tables
from threadtally.operators.versions import get_latest_rows
from threadtally.schemas import (
    ARRIVAL_COLUMNS,
    ENTITIES,
    SOURCE_COLUMN,
    DEFAULT_KEY_MAPPING,
    KeyMapping,
    Tables,
)
from threadtally.sources.archive import Archive
from threadtally.sources.landing import Landing
from threadtally.sources.locations import Location
from threadtally.sources.scratch import ScratchSpace, job_space, materialize
from threadtally.sources.tables import KeyedTable

STORED, LANDED, LOGGED = KINDS = ("stored", "landed", "logged")


class Source(NamedTuple):
    """A merge input: an archive or export, or a landing directory's responses or write log."""

    kind: str
    folder: str


@job_space()
def merge_collections(
    spark: SparkSession,
    sources: Sequence[Source],
    archive_dir: str,
    keys: KeyMapping = DEFAULT_KEY_MAPPING,
) -> Tables:
    """Merge sources into an archive, creating it if it does not exist.

    For each key, the last source that contains it supplies the entire row. A source already
    registered in the archive keeps its original precedence. Returns the archive's rows with
    ``source`` (the source kind), ``n_sources`` (how many of the given sources contain the key) and
    ``conflict`` (whether those sources disagree on a declared column).
    """
    if not sources or any(source.kind not in KINDS for source in sources):
        raise ValueError(
            f"give at least one source, each of a kind among {', '.join(KINDS)}"
        )
    unique_sources = dict.fromkeys(
        (kind, Location(spark, source_dir).absolute()) for kind, source_dir in sources
    )
    archive = Archive.create(spark, archive_dir)
    source_tables, reject_dfs = [], []
    for kind, source_dir in unique_sources:
        records, rejects_df = assign_source_id(
            archive, f"{kind}:{source_dir}", *_read(spark, kind, source_dir, keys)
        )
        source_tables.append(records)
        if rejects_df is not None:
            reject_dfs.append(rejects_df)

    compared = Tables(*map(compare_sources, ENTITIES, zip(*source_tables)))
    merged = write_records_and_rejects(
        archive,
        compared,
        union_all(reject_dfs) if reject_dfs else None,
        _upsert_sources,
    )
    source_kinds = F.lit([name.partition(":")[0] for name in archive.sources()])
    lineage_columns = [
        *ARRIVAL_COLUMNS,
        SOURCE_COLUMN,
        F.get(source_kinds, SOURCE_COLUMN).alias("source"),
        *AGREEMENT_FIELDS,
    ]
    return Tables(
        *(df.select(*e.fields, *lineage_columns) for e, df in zip(ENTITIES, merged))
    )


def _upsert_sources(table: KeyedTable, compared: DataFrame) -> DataFrame:
    """Upsert the rows of all sources at once, and return the table with the agreement columns.

    A table's first commit contains the whole table, so the agreement columns are written directly
    to its files, where other readers ignore them. This avoids another shuffle for a join.
    """
    if not table.paths():
        return table.widened(AGREEMENT_FIELDS).upsert(compared)
    latest_df = materialize(get_latest_rows(compared, table.key, table.order))
    table.upsert(latest_df.drop(*AGREEMENT_FIELDS))
    agreement_df = ScratchSpace(table.spark).keep(
        latest_df.select(*table.key, *AGREEMENT_FIELDS)
    )
    joined_df = table.read().join(agreement_df, table.key, "left")
    return joined_df.fillna({"n_sources": 0, "conflict": False})


def _read(
    spark: SparkSession, kind: str, source_dir: str, keys: KeyMapping
) -> tuple[Tables, DataFrame | None]:
    """Read a source's latest row per key with arrival metadata, plus its rejects if applicable."""
    if kind == STORED:
        return (
            Tables(
                *map(_with_version, map(Archive(spark, source_dir).table, ENTITIES))
            ),
            None,
        )
    landing = Landing(spark, source_dir)
    if kind == LOGGED:
        versions, rejects_df = map(landing.log, ENTITIES), None
    else:
        validated_df = stage_validated_records(landing, keys)
        versions, rejects_df = get_valid_tables(validated_df), reject_records(
            validated_df
        )
    return (
        Tables(*(get_latest_rows(df, [e.key]) for e, df in zip(ENTITIES, versions))),
        rejects_df,
    )


def _with_version(table: KeyedTable) -> DataFrame:
    """Read current rows with the table version as ``seq``, so they count as new only if it changes."""
    return table.read().withColumns(
        {"seq": F.lit(table.version()).cast("bigint"), "pos": F.lit(0)}
    )
