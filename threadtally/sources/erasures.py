"""Tombstones for users erased from an archive and for their content. Only IDs are stored."""

from __future__ import annotations

from pyspark.sql import DataFrame

from threadtally.operators.erasure import find_keys_by_authors, apply_erasures
from threadtally.operators.lookup import build_range_filter
from threadtally.schemas import ENTITIES, USER, Entity
from threadtally.sources.locations import Location
from threadtally.sources.tables import Table

_FOLDER = "_erasures"
_BEGUN, _FINISHED = "begun", "finished"


class ErasureStore:
    """Stores each table's erased keys. The keys for the users table identify the erased users."""

    def __init__(self, archive_root: Location):
        self.archive_root = archive_root
        self.folder = archive_root / _FOLDER

    def exist(self) -> bool:
        """Return whether the archive has erasures. Raise if the erasure job did not finish."""
        names = self.folder.names()
        if names and _FINISHED not in names:
            raise FileNotFoundError(
                f"{self.archive_root.path} is incomplete: rerun its erasure"
            )
        return bool(names)

    def begin(self, origin: str) -> None:
        """Start an erasure of ``origin`` in an empty folder, or resume that erasure."""
        start_marker = self.folder / _BEGUN
        if self.archive_root.names() in ([], [_FOLDER]) and not start_marker.exists():
            start_marker.write_text(origin)
        if not start_marker.exists() or start_marker.read_text() != origin:
            raise ValueError(
                f"{self.archive_root.path} is in use and was not made from {origin}"
            )

    def finish(self) -> None:
        """Mark the erasure as complete, making the archive available to readers and writers."""
        if not (self.folder / _FINISHED).exists():
            (self.folder / _FINISHED).write_text()

    def inherit(self, base_store: ErasureStore) -> None:
        """Copy the erased keys from the archive that this one is initialized from."""
        for entity in ENTITIES:
            self.purged(entity).replace(base_store.keys(entity))
        self.finish()

    def purged(self, entity: Entity) -> Table:
        """Return the table of hard-deleted keys, which appear in none of the data files."""
        return self._keys("purged", entity)

    def hidden(self, entity: Entity) -> Table:
        """Return the table of soft-deleted keys, which later writes attributed to an erased user."""
        return self._keys("hidden", entity)

    def keys(self, entity: Entity) -> DataFrame:
        """Return all erased keys for an entity."""
        return self.purged(entity).read().union(self.hidden(entity).read())

    def version(self) -> int:
        """Return a version number that increases whenever a write erases another key."""
        return (
            sum(self.hidden(entity).version() for entity in ENTITIES)
            if self.exist()
            else 0
        )

    def admit(self, entity: Entity, versions: DataFrame) -> DataFrame:
        """Apply erasures to incoming rows, permanently tombstoning keys with an erased author."""
        erased_users = self.keys(USER)
        range_filter = build_range_filter(versions, entity.key, self.keys(entity))
        if entity.actor:
            known_keys = self.keys(entity).where(range_filter)
            new_keys = find_keys_by_authors(versions, entity, erased_users).join(
                known_keys, entity.key, "left_anti"
            )
            self.hidden(entity).append(new_keys)
            self.hidden(entity).tidy()
        return apply_erasures(
            versions, entity, self.keys(entity).where(range_filter), erased_users
        )

    def _keys(self, kind: str, entity: Entity) -> Table:
        path = f"{self.folder.path}/{kind}_{entity.table}"
        return Table(
            self.folder.spark, path, f"{entity.key} bigint", sorted_by=entity.key
        )
