"""Archive storage: keyed tables for users, posts and replies, plus a rejected records table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadtally.operators.lookup import build_range_filter
from threadtally.schemas import (
    ARRIVAL_COLUMNS,
    ENTITIES,
    POST,
    REJECT_SCHEMA,
    REPLY,
    SOURCE_COLUMN,
    Entity,
    Tables,
)
from threadtally.sources.erasures import ErasureStore
from threadtally.sources.locations import Location, ManagedFolder
from threadtally.sources.tables import KeyedTable, Table

# Metadata files that record the base tables' folder, the folder the archive was created from,
# and the name of each source.
_BASE_POINTER = "_base"
_ORIGIN_POINTER = "_origin"
_SOURCES = "_sources"


class Archive:
    """An existing archive folder.

    The archive's base tables are the plain Parquet tables ``users.parquet``, ``posts.parquet`` and
    ``replies.parquet``, if present, either in the folder itself or in the export it was created
    from. They are read-only. Their rows have no arrival metadata, so any write to the same key
    supersedes them.

    Each landing folder or log has its own sequence numbering, so the archive numbers its sources
    in the order they are first seen. A later source takes precedence over an earlier one
    regardless of ``seq``, and merging a source is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Location(spark, path)
        pointer = self.root / _BASE_POINTER
        self._base = (
            Location(spark, pointer.read_text()) if pointer.exists() else self.root
        )
        self.rejects = Table(
            spark, f"{self.root.path}/rejects", REJECT_SCHEMA, sorted_by="seq"
        )
        self.erasures = ErasureStore(self.root)

    @classmethod
    def create(cls, spark: SparkSession, path: str, base: str | None = None) -> Archive:
        """Open an archive, creating any missing tables and preserving existing data.

        A new archive can reference the export folder ``base`` without copying it. If ``base`` is
        an archive that has been written to, its current rows are copied instead, and its erasures
        are inherited.
        """
        root = Location(spark, path)
        if base:
            _init_from_base(root, cls(spark, base))
        for entity in ENTITIES:
            Table(spark, f"{root.path}/{entity.table}").create()
        return cls(spark, path)

    def table(self, entity: Entity) -> KeyedTable:
        """Return an entity's table, or raise ``FileNotFoundError`` if it does not exist."""
        folder = self.root / entity.table
        base = self._base / f"{entity.table}.parquet"
        # A missing export must fail the read rather than be treated as an empty table.
        has_base = self._base is not self.root or base.exists()
        if not (has_base or folder.exists()):
            raise FileNotFoundError(
                f"no archive with {entity.table} at {self.root.path}"
            )
        return KeyedTable(
            self.spark,
            folder.path,
            entity.stamped_schema,
            key=[entity.key],
            order=[SOURCE_COLUMN, *ARRIVAL_COLUMNS],
            base=base.path if has_base else None,
            hidden=self.erasures.hidden(entity) if self.erasures.exist() else None,
        )

    def all_tables(self) -> list[Table]:
        """Return the three keyed tables and the rejects table."""
        return [*map(self.table, ENTITIES), self.rejects]

    def read(self) -> Tables:
        """Return a snapshot of the current rows, unaffected by later writes."""
        return Tables(
            *(self.table(entity).read().drop(SOURCE_COLUMN) for entity in ENTITIES)
        )

    def sources(self) -> list[str]:
        """Return the names of the merged sources, ordered by source number."""
        folder = self.root / _SOURCES
        return [(folder / number).read_text() for number in folder.names()]

    def source_number(self, name: str) -> int:
        """Return a source's index in ``sources``, appending the source if it is new."""
        known_sources = self.sources()
        if name in known_sources:
            return known_sources.index(name)
        (self.root / f"{_SOURCES}/{len(known_sources):010d}").write_text(name)
        return len(known_sources)

    def admit(self, entity: Entity, versions: DataFrame) -> DataFrame:
        """Apply the archive's erasures to incoming rows. Every writer must call this."""
        return (
            self.erasures.admit(entity, versions) if self.erasures.exist() else versions
        )

    def upsert(self, entity: Entity, versions: DataFrame, source: str) -> DataFrame:
        """Upsert rows with arrival metadata from ``source`` and return the rows written."""
        number = F.lit(self.source_number(source))
        return self.table(entity).upsert(
            self.admit(entity, versions).withColumn(SOURCE_COLUMN, number)
        )

    def create_views(self) -> Tables:
        """Register the current rows as the temp views ``users``, ``posts`` and ``replies``."""
        for entity, df in zip(ENTITIES, self.read()):
            df.select(*entity.fields).createOrReplaceTempView(entity.table)
        return Tables(*(self.spark.table(entity.table) for entity in ENTITIES))

    def add_rejects(self, rejects: DataFrame) -> None:
        """Append rejected records, skipping those already stored by an earlier delivery."""
        rejects = rejects.to(StructType.fromDDL(REJECT_SCHEMA))
        if self.rejects.commits():
            existing_df = self.rejects.read()
            candidate_filter = (
                build_range_filter(rejects, "seq", existing_df) | F.col("seq").isNull()
            )
            rejects = rejects.subtract(existing_df.where(candidate_filter))
        self.rejects.append(rejects)

    def plain_tables(self, parent: Location) -> Location:
        """Return a plain Parquet snapshot folder: the base if unchanged, else a new one in ``parent``."""
        if not any(
            Table(self.spark, f"{self.root.path}/{e.table}").commits() for e in ENTITIES
        ):
            return self._base
        snapshot_dir = ManagedFolder(parent, "start")
        for entity, df in zip(ENTITIES, self.read()):
            df.select(*entity.fields).write.parquet(
                f"{snapshot_dir.path}/{entity.table}.parquet"
            )
        return snapshot_dir


def load_tables(spark: SparkSession, path: str) -> Tables:
    """Load the current users, posts and replies from an archive or export folder."""
    return Archive(spark, path).read()


def load_table(spark: SparkSession, path: str, entity: Entity) -> DataFrame:
    """Load an entity's current rows, selecting only its declared columns."""
    return Archive(spark, path).table(entity).read().select(*entity.fields)


def load_threads(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Load the current posts and replies."""
    archive = Archive(spark, path)
    return archive.table(POST).read().drop(SOURCE_COLUMN), archive.table(
        REPLY
    ).read().drop(SOURCE_COLUMN)


def _init_from_base(root: Location, base: Archive) -> None:
    origin_pointer = root / _ORIGIN_POINTER
    base_pointer = root / _BASE_POINTER
    if not root.names():
        origin_pointer.write_text(base.root.absolute())
    recorded_origin = origin_pointer if origin_pointer.exists() else base_pointer
    if (
        not recorded_origin.exists()
        or recorded_origin.read_text() != base.root.absolute()
    ):
        raise ValueError(
            f"{root.path} is in use and was not created on {base.root.path}"
        )
    if not base_pointer.exists():
        if base.erasures.exist():
            ErasureStore(root).inherit(base.erasures)
        base_pointer.write_text(base.plain_tables(root).absolute())
