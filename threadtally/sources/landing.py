"""Read the landing folder, where fetchers and external collectors write their files.

::

    <landing>/timeline_responses/, reply_responses/            JSON Lines, one response per line
    <landing>/user_versions/, post_versions/, reply_versions/  Parquet write logs

Files may be in subfolders. They must appear atomically and must not change afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtally.operators.versions import with_posted_timestamp
from threadtally.schemas import FEEDS, Entity, Feed, Responses
from threadtally.sources.locations import Location

FILES_PER_BATCH = 1_000

RESPONSE_FORMAT = "json"
LOG_FORMAT = "parquet"
# By default, Spark skips files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"
_CORRUPT_RECORD_COLUMN = "unreadable"
_READ_OPTIONS = {
    "recursiveFileLookup": "true",
    "timeZone": "UTC",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


class Landing:
    """Reads a landing folder in batch mode, or streams up to ``files_per_batch`` files per trigger."""

    def __init__(
        self, spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
    ):
        self.spark = spark
        self.root = Location(spark, path)
        self.files_per_batch = files_per_batch
        if not self.root.exists():
            raise FileNotFoundError(f"no landing folder at {path}")

    @property
    def source(self) -> str:
        """The source name that identifies this folder's responses in an archive."""
        return f"landed:{self.root.absolute()}"

    def feed(self, feed: Feed) -> DataFrame:
        """Read all landed responses for a feed.

        A corrupt line yields a response with a null body. When ``seq`` is null, the ``line``
        column identifies the response by its file path and a hash of the line.
        """
        return _with_raw_line(
            self._read(feed.table, RESPONSE_FORMAT, _schema_with_corrupt_record(feed))
        )

    def responses(self) -> Responses:
        return Responses(*map(self.feed, FEEDS))

    def log(self, entity: Entity) -> DataFrame:
        """Read an entity's full write log, converting epoch strings to timestamps."""
        return with_posted_timestamp(
            self._read(entity.log, LOG_FORMAT, entity.log_schema)
        )

    def feed_stream(self, feed: Feed) -> DataFrame:
        return _with_raw_line(
            self._stream(feed.table, RESPONSE_FORMAT, _schema_with_corrupt_record(feed))
        )

    def log_stream(self, entity: Entity) -> DataFrame:
        """Stream an entity's write log, converting epoch strings to timestamps."""
        return with_posted_timestamp(
            self._stream(entity.log, LOG_FORMAT, entity.log_schema)
        )

    def _read(self, name: str, file_format: str, schema: str) -> DataFrame:
        folder = self.root / name
        paths = [folder.path] if folder.exists() else []
        return self.spark.read.load(paths, file_format, schema, **_READ_OPTIONS)

    def _stream(self, name: str, file_format: str, schema: str) -> DataFrame:
        folder = self.root / name
        folder.make_folder()
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch,
            maxFileAge=_MAX_FILE_AGE,
            **_READ_OPTIONS,
        )
        return reader.load(folder.path, file_format, schema)


def _schema_with_corrupt_record(feed: Feed) -> str:
    return f"{feed.schema}, {_CORRUPT_RECORD_COLUMN} string"


def _with_raw_line(responses: DataFrame) -> DataFrame:
    line_id = F.concat_ws(
        "#", "_metadata.file_path", F.sha1(F.coalesce(_CORRUPT_RECORD_COLUMN, "body"))
    )
    return responses.withColumn("line", F.when(F.col("seq").isNull(), line_id)).drop(
        _CORRUPT_RECORD_COLUMN
    )
