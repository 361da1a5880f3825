"""Replay an export into a landing folder to test a batch or streaming job on recorded data.

Every row is delivered exactly once and unchanged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtally.schemas import JSON_TIMESTAMP_OPTIONS, Entity, Feed
from threadtally.session import run_concurrently
from threadtally.sources.export import ExportReader
from threadtally.sources.landing import LOG_FORMAT, RESPONSE_FORMAT
from threadtally.sources.scratch import ScratchSpace

# Files with fewer responses do not justify the overhead of a separate task.
_MIN_RESPONSES_PER_FILE = 500


class FeedReplayer:
    """Delivers feeds and entity write logs to a new landing folder in batches, called waves.

    Rows are randomly assigned to waves, so they arrive out of order and duplicates can span waves.
    """

    def __init__(
        self, export: ExportReader, sources: Sequence[Feed | Entity], waves: int = 1
    ):
        self._export = export
        self._waves = waves
        folder = ScratchSpace(export.spark).folder
        self._waiting = folder / "waiting"
        self._landing = folder / "landing"
        self._landing.make_folder()
        run_concurrently(
            export.spark, *(partial(self._prepare, source) for source in sources)
        )

    @property
    def landing(self) -> str:
        return self._landing.path

    def waves(self) -> Iterator[int]:
        """Deliver one wave per iteration and yield its index."""
        for wave in range(self._waves):
            for name in self._waiting.names():
                staged_dir = self._waiting / f"{name}/wave={wave}"
                if staged_dir.exists():
                    (self._landing / name).make_folder()
                    staged_dir.move_to(self._landing / f"{name}/wave-{wave}")
            yield wave

    def deliver_all(self) -> str:
        """Deliver every wave and return the landing folder path."""
        for _ in self.waves():
            pass
        return self.landing

    def _prepare(self, source: Feed | Entity) -> None:
        if isinstance(source, Feed):
            name = source.table
            schema = source.schema
            file_format = RESPONSE_FORMAT
        else:
            name = source.log
            schema = source.log_schema
            file_format = LOG_FORMAT
        df = self._export.read(name, schema)
        staging_path = f"{self._waiting.path}/{name}"
        options = self._response_options(df) if isinstance(source, Feed) else {}
        if self._waves == 1:
            df.write.save(f"{staging_path}/wave=0", file_format, **options)
        else:
            df_with_wave = df.withColumn("wave", F.floor(F.rand(seed=0) * self._waves))
            df_with_wave.write.partitionBy("wave").save(
                staging_path, file_format, **options
            )

    def _response_options(self, responses: DataFrame) -> dict[str, str | int]:
        """Return gzip writer options, as plain JSON is several times larger than the source table.

        Gzip files are not splittable, so they are sized to give each wave one file per core.
        """
        num_files = self._waves * self._export.spark.sparkContext.defaultParallelism
        records_per_file = max(
            math.ceil(responses.count() / num_files), _MIN_RESPONSES_PER_FILE
        )
        return {
            **JSON_TIMESTAMP_OPTIONS,
            "compression": "gzip",
            "maxRecordsPerFile": records_per_file,
        }
