"""User data erasure. ``erased_users`` has one row per user ``id``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtally.operators.skew import find_hot_keys, salted_join
from threadtally.schemas import POST, Entity


def find_keys_by_authors(
    versions: DataFrame, entity: Entity, erased_users: DataFrame
) -> DataFrame:
    """Return the keys of posts or replies with any version authored by one of ``erased_users``."""
    record_authors = versions.select(entity.key, entity.actor).dropna()
    erased_ids = erased_users.select(F.col("id").alias(entity.actor))
    salts = find_hot_keys(record_authors, entity.actor, erased_ids)
    matched = salted_join(
        record_authors,
        erased_ids,
        entity.actor,
        spread_by=entity.key,
        how="left_semi",
        salts=salts,
    )
    return matched.select(entity.key).distinct()


def apply_erasures(
    df: DataFrame, entity: Entity, keys: DataFrame, erased_users: DataFrame
) -> DataFrame:
    """Drop rows matching ``keys``. For posts, also null any ``user_id`` in ``erased_users``."""
    columns = df.columns
    if entity is POST:
        erased_ids = erased_users.select(
            F.col("id").alias("user_id"), F.lit(True).alias("is_listed")
        )
        salts = find_hot_keys(df, "user_id", erased_ids)
        flagged = salted_join(
            df, erased_ids, "user_id", spread_by=POST.key, how="left", salts=salts
        )
        df = flagged.withColumn(
            "user_id", F.when(F.isnull("is_listed"), F.col("user_id"))
        )
    return df.join(keys, entity.key, "left_anti").select(columns)
