"""Helpers for building small test DataFrames and random text. All data is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiouä"]
_WORDS = [a + b for a in _SYLLABLES for b in _SYLLABLES]
random.Random(0).shuffle(_WORDS)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_names: str = ""
) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame, adding each column in ``extra_names`` as "extra"."""
    extra_columns = (F.lit("extra").alias(name) for name in extra_names.split())
    return table(spark, "doc_id long, text string", rows).select("*", *extra_columns)


def words(seed: int, count: int) -> list[str]:
    """Sample synthetic words from a Zipf-like distribution: a few are common, most are rare."""
    rng = random.Random(seed)
    return [_WORDS[int(len(_WORDS) ** rng.random()) - 1] for _ in range(count)]


def make_text(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as plain tuples in a deterministic order."""
    return sort_rows(map(_to_builtin, df.collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _to_builtin(value: object) -> object:
    if isinstance(value, tuple):
        return tuple(map(_to_builtin, value))
    return list(map(_to_builtin, value)) if isinstance(value, list) else value
