"""Read an export: a folder of named Parquet tables, such as ``posts.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadtally.operators.versions import with_posted_timestamp
from threadtally.schemas import ENTITIES, FEEDS, Entity, Feed, Responses, Tables
from threadtally.sources.archive import load_table


class ExportReader:
    """Reads stored tables, write logs and responses with their declared schemas."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}.parquet")

    def table(self, entity: Entity) -> DataFrame:
        """Read an entity's current rows, including any later archive writes to the folder."""
        return load_table(self.spark, self.path, entity)

    def tables(self) -> Tables:
        return Tables(*map(self.table, ENTITIES))

    def log(self, entity: Entity) -> DataFrame:
        """Read an entity's write log, converting epoch strings to timestamps."""
        return with_posted_timestamp(self.read(entity.log, entity.log_schema))

    def logs(self) -> Tables:
        return Tables(*map(self.log, ENTITIES))

    def feed(self, feed: Feed) -> DataFrame:
        return self.read(feed.table, feed.schema)

    def responses(self) -> Responses:
        return Responses(*map(self.feed, FEEDS))
