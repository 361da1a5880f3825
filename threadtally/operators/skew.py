"""Many-to-one joins on skewed keys, such as a bot or a viral thread.

Spark skips adaptive skew join handling when an adjacent aggregation shares the join's
partitioning, which is the usual case here. Instead, hot keys are detected by sampling and salted:
their rows are distributed across several tasks, and only their lookup rows are replicated.
Sampling affects only the partitioning, never the join result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtally.operators.frames import estimate_size_bytes
from threadtally.sources.scratch import cached

# Tables this small cannot cause straggler tasks, so hot key detection is not worth a job.
SMALL_TABLE_BYTES = 4 * 2**20
SAMPLE_FRACTION = 0.01
# Keys sampled at most this many times are too rare to cause straggler tasks.
MIN_SIGHTINGS = 50
# Salts hash to arbitrary partitions. Several salts per partition's worth of rows even out collisions.
SALTS_PER_SHARE = 4

_SALT_COLUMN = "_salt"

SaltCounts = Mapping[object, int]


def find_hot_keys(
    rows: DataFrame, key: str, lookup: DataFrame | None = None
) -> SaltCounts:
    """Return salt counts for keys, including null, that exceed one shuffle partition's share.

    The shuffle partition count bounds both the number of keys and their salt counts. This rescans
    the key column, so ``rows`` should be stored or materialized. The scan is skipped if Spark will
    broadcast ``lookup``: the join then needs no shuffle, so no key is hot.
    """
    if lookup is not None and _will_be_broadcast(lookup):
        return {}
    if estimate_size_bytes(rows) <= SMALL_TABLE_BYTES:
        return {}
    n_partitions = _get_shuffle_partitions(rows.sparkSession)
    sample = rows.select(key).sample(SAMPLE_FRACTION, seed=0)
    counts = sample.rollup(key).agg(F.count("*").alias("sightings"), F.grouping(key))
    top_counts = counts.orderBy(F.desc("sightings")).take(n_partitions + 1)
    rows_per_partition = (
        sum(count for _, count, is_total in top_counts if is_total) / n_partitions
    )
    return {
        value: math.ceil(SALTS_PER_SHARE * count / rows_per_partition)
        for value, count, is_total in top_counts
        if not is_total and count > max(rows_per_partition, MIN_SIGHTINGS)
    }


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    *,
    spread_by: str,
    how: str = "inner",
    salts: SaltCounts | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per ``key``, salting hot keys to avoid skew.

    ``spread_by`` is a column that varies among rows with the same key. If ``rows`` is expensive to
    compute, call ``find_hot_keys`` on its source table and pass the result as ``salts``.
    """
    return SaltedRows.of(rows, key, spread_by=spread_by, salts=salts).join(lookup, how)


@dataclass(frozen=True)
class SaltedRows:
    """The many side of a many-to-one join, salted once for reuse across lookup tables."""

    rows: DataFrame
    key: str
    salts: SaltCounts

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: str,
        *,
        spread_by: str,
        salts: SaltCounts | None = None,
    ) -> SaltedRows:
        """Salt hot keys with a hash of ``spread_by``, so task retries are deterministic."""
        salts = find_hot_keys(rows, key) if salts is None else salts
        if salts:
            rows = rows.withColumn(
                _SALT_COLUMN, F.pmod(F.hash(spread_by), _n_salts(key, salts))
            )
        return cls(rows, key, salts)

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join to a lookup table with one row per key. Supports inner, left, semi and anti joins."""
        if self.salts:
            salt_values = F.sequence(F.lit(0), _n_salts(self.key, self.salts) - 1)
            lookup = lookup.withColumn(_SALT_COLUMN, F.explode(salt_values))
        return self.rows.join(lookup, self._join_columns(), how).drop(_SALT_COLUMN)

    @contextmanager
    def pinned(self) -> Iterator[SaltedRows]:
        """Cache the rows partitioned and sorted by join key, so only lookup tables are shuffled."""
        join_columns = self._join_columns()
        n_partitions = max(self.rows.rdd.getNumPartitions(), 1)
        partitioned = self.rows.repartition(
            n_partitions, *join_columns
        ).sortWithinPartitions(*join_columns)
        with cached(partitioned):
            yield replace(self, rows=partitioned)

    def _join_columns(self) -> list[str]:
        return [self.key, _SALT_COLUMN] if self.salts else [self.key]


def _n_salts(key: str, salts: SaltCounts) -> Column:
    """Return the salt count for each row's key, defaulting to 1."""
    key_column = F.col(key)
    salt_count = F.when(key_column.isNull(), salts.get(None, 1))
    if hot_keys := [hot_key for hot_key in salts if hot_key is not None]:
        salt_map = F.map_from_arrays(
            F.lit(hot_keys), F.lit([salts[hot_key] for hot_key in hot_keys])
        )
        salt_count = salt_count.when(key_column.isin(hot_keys), salt_map[key_column])
    return salt_count.otherwise(1)


def _get_shuffle_partitions(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _will_be_broadcast(lookup: DataFrame) -> bool:
    return (
        estimate_size_bytes(lookup)
        <= lookup.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
