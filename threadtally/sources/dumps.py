"""Read table dumps from another database to migrate an existing archive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtally.operators.versions import with_posted_timestamp
from threadtally.schemas import Entity

# Reader options per format. CSV follows RFC 4180 with a header: an unquoted empty field is null,
# while a quoted one is an empty string.
DUMP_FORMATS = {
    "parquet": {},
    "json": {"mode": "FAILFAST", "primitivesAsString": "true"},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        # By default, Spark would also read empty strings as null.
        "nullValue": "\0",
    },
}


def read_dump(
    spark: SparkSession,
    path: str,
    file_format: str,
    entity: Entity,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a dump, rename its columns using ``column_mapping`` and cast to the entity's schema.

    ``posted`` may be a timestamp or epoch seconds. A missing column is an error. Each CSV file is
    read by a single task because fields may span lines, so split a large dump into many files.
    """
    raw_df = spark.read.load(path, file_format, **DUMP_FORMATS[file_format])
    df = with_posted_timestamp(raw_df.withColumnsRenamed(dict(column_mapping or {})))
    return df.select(
        *(F.col(name).cast(sql_type) for name, sql_type in entity.fields.items())
    )
