"""Last-write-wins deduplication of row versions by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadtally.functions.times import parse_epoch_text
from threadtally.schemas import ARRIVAL_COLUMNS, ARRIVAL_FIELDS


def with_posted_timestamp(rows: DataFrame) -> DataFrame:
    """Convert ``posted`` to a timestamp if it holds epoch seconds as a string or number."""
    posted_type = dict(rows.dtypes).get("posted", "timestamp")
    if posted_type == "timestamp":
        return rows
    seconds = (
        F.col("posted")
        if posted_type == "string"
        else F.col("posted").try_cast("bigint")
    )
    return rows.withColumn("posted", parse_epoch_text(seconds.cast("string")))


def with_stamps(rows: DataFrame) -> DataFrame:
    """Add missing arrival columns as nulls, which sort as older than any write."""
    missing = {
        name: dtype
        for name, dtype in ARRIVAL_FIELDS.items()
        if name not in rows.columns
    }
    return rows.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in missing.items()}
    )


def get_latest_rows(
    versions: DataFrame, key: Sequence[str], order: Sequence[str] = ARRIVAL_COLUMNS
) -> DataFrame:
    """Return the latest row per key by ``order``, treating nulls as oldest."""
    return _get_first_row_per_key(
        versions, key, [F.desc_nulls_last(name) for name in order]
    )


def get_earliest_rows(versions: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the earliest row per key by arrival order."""
    return _get_first_row_per_key(
        versions, key, [F.asc(name) for name in ARRIVAL_COLUMNS]
    )


def filter_newer_rows(
    rows: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    order: Sequence[str] = ARRIVAL_COLUMNS,
) -> DataFrame:
    """Filter ``rows`` (one per key) to those newer by ``order`` than all their stored versions."""
    stamp = F.struct(*order)
    stored_stamps = stored.select(
        *(F.col(name).alias(f"_stored_{name}") for name in key),
        stamp.alias("_stored_stamp"),
    )
    same_key = [F.col(name) == F.col(f"_stored_{name}") for name in key]
    return rows.join(
        stored_stamps, [*same_key, stamp <= F.col("_stored_stamp")], "left_anti"
    )


def compute_signed_changes(
    current: DataFrame, versions: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Compute the row deltas from upserting ``versions`` into ``current`` (one row per key).

    Upserted rows have ``weight`` 1, and the rows they replace have ``weight`` -1. Adding the
    weights to a count over the old table gives the count over the new one.
    """
    row = F.struct(*(name for name in versions.columns if name not in key))
    old_stamp, new_stamp = (
        F.struct(*(f"{side}.{name}" for name in ARRIVAL_COLUMNS))
        for side in ("old", "new")
    )
    rows_by_weight = F.create_map(F.lit(1), "new", F.lit(-1), "old")
    return (
        get_latest_rows(versions, key)
        .select(*key, row.alias("new"))
        .join(current.select(*key, row.alias("old")), list(key), "left")
        .where(new_stamp > old_stamp)
        .select(*key, F.explode(rows_by_weight).alias("weight", "row"))
        .where(F.col("row").isNotNull())
        .select(*key, "row.*", "weight")
    )


def _get_first_row_per_key(
    versions: DataFrame, key: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row per key by ``order``.

    Spark plans this pattern as a top-1 on both sides of the shuffle (``WindowGroupLimit``), so each
    map task shuffles one row per key regardless of the number of versions. Unlike ``max_by`` over
    a struct, it also allows column pruning.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return (
        versions.withColumn("_place", row_number)
        .where(F.col("_place") == 1)
        .drop("_place")
    )
