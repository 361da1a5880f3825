"""Listings of all three tables in a common schema, for reporting what a job has stored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadtally.operators.frames import semi_join, union_all
from threadtally.schemas import (
    ARRIVAL_COLUMNS,
    ENTITIES,
    POST,
    SOURCE_COLUMN,
    Entity,
    Tables,
)

AGREEMENT_FIELDS = {"n_sources": "int", "conflict": "boolean"}


def list_rows(tables: Tables, *extra_columns: str) -> DataFrame:
    """Union all tables as ``(table_name, id, actor_id, posted, text)`` plus ``extra_columns``."""

    def to_common_schema(entity: Entity, df: DataFrame) -> DataFrame:
        actor, posted = (
            (F.col(entity.actor), F.col("posted")) if entity.actor else (None, None)
        )
        return df.select(
            F.lit(entity.table).alias("table_name"),
            F.col(entity.key).alias("id"),
            F.lit(actor).cast("bigint").alias("actor_id"),
            F.lit(posted).cast("timestamp").alias("posted"),
            F.col(entity.text).alias("text"),
            *extra_columns,
        )

    return union_all(map(to_common_schema, ENTITIES, tables))


def list_user_references(tables: Tables) -> DataFrame:
    """List each row's user references as ``(table_name, id, actor_id, post_user_id, text)``."""

    def to_common_schema(entity: Entity, df: DataFrame) -> DataFrame:
        post_user_id = (
            F.col("user_id") if entity is POST else F.lit(None).cast("bigint")
        )
        return df.select(
            F.lit(entity.table).alias("table_name"),
            F.col(entity.key).alias("id"),
            F.col(entity.actor or entity.key).alias("actor_id"),
            post_user_id.alias("post_user_id"),
            F.col(entity.text).alias("text"),
        )

    return union_all(map(to_common_schema, ENTITIES, tables))


def classify_writes(stored: Tables, writes: Tables) -> Tables:
    """Add ``was_stored`` and ``change`` (inserted, updated or unchanged) to the written rows."""

    def classify_rows(
        entity: Entity, old_rows: DataFrame, new_rows: DataFrame
    ) -> DataFrame:
        row_struct = F.struct(*entity.fields)
        matched_rows = semi_join(old_rows, new_rows, [entity.key]).select(
            entity.key, F.lit(True).alias("was_stored"), row_struct.alias("old_row")
        )
        change_type = (
            F.when(F.col("was_stored").isNull(), "inserted")
            .when(F.col("old_row") == row_struct, "unchanged")
            .otherwise("updated")
        )
        return (
            new_rows.join(matched_rows, entity.key, "left")
            .withColumns(
                {"change": change_type, "was_stored": F.col("was_stored").isNotNull()}
            )
            .drop("old_row")
        )

    return Tables(*map(classify_rows, ENTITIES, stored, writes))


def with_change_type(tables: Tables, classified_writes: Tables) -> Tables:
    """Add ``change`` from ``classify_writes`` to full tables, marking unmatched rows unchanged."""

    def add_change_type(entity: Entity, df: DataFrame, changes: DataFrame) -> DataFrame:
        joined = df.join(changes.select(entity.key, "change"), entity.key, "left")
        return joined.fillna("unchanged", "change")

    return Tables(*map(add_change_type, ENTITIES, tables, classified_writes))


def compare_sources(entity: Entity, sources: Sequence[DataFrame]) -> DataFrame:
    """Union the sources, adding ``n_sources`` per key and a ``conflict`` flag if values differ.

    Each source provides its current rows and its source number, so a key has about one row per
    source. The output is grouped by key with the highest-precedence row first, so deduplicating it
    needs no further shuffle or sort. A null key matches no source.
    """
    key_window = (
        Window.partitionBy(entity.key)
        .orderBy(*map(F.desc_nulls_last, (SOURCE_COLUMN, *ARRIVAL_COLUMNS)))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    has_key = F.col(entity.key).isNotNull()
    n_sources = F.size(
        F.collect_set(F.when(has_key, F.col(SOURCE_COLUMN))).over(key_window)
    )
    values_differ = F.min("row").over(key_window) != F.max("row").over(key_window)
    value_struct = F.struct(*(name for name in entity.fields if name != entity.key))
    return (
        union_all(sources)
        .select(entity.key, value_struct.alias("row"), *ARRIVAL_COLUMNS, SOURCE_COLUMN)
        .withColumns({"n_sources": n_sources, "conflict": has_key & values_differ})
        .select(entity.key, "row.*", *ARRIVAL_COLUMNS, SOURCE_COLUMN, *AGREEMENT_FIELDS)
    )
