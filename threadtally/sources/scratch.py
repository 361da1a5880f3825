"""Scratch storage for intermediate results that must survive executor loss.

Results are written as Parquet under the shared folder configured in ``spark.checkpoint.dir``.
Materializing a DataFrame truncates its lineage and gives the planner an accurate size for choosing
a join strategy, which a long chain of estimates would not.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from threadtally.sources.locations import Location, ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_current_job: ContextVar[ExitStack | None] = ContextVar("current_job", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")


class ScratchSpace:
    """A temporary folder, deleted when its ``with`` block or the application exits."""

    def __init__(self, spark: SparkSession):
        self.folder = ManagedFolder(
            Location(spark, shared_folder(spark)), "threadtally"
        )
        self.folder.remove_at_exit()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to Parquet and return a DataFrame that reads them back."""
        path = ManagedFolder(self.folder, "rows").path
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.folder.remove()


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique temporary output path that is deleted when the application exits."""
    return f"{ScratchSpace(spark).folder.path}/{name}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage so that repeated or later reads do not recompute them.

    The files are deleted when the enclosing ``job_space`` exits, or otherwise at application exit.
    """
    scratch = ScratchSpace(rows.sparkSession)
    if cleanup_stack := _current_job.get():
        cleanup_stack.push(scratch)
    return scratch.keep(rows)


@contextmanager
def job_space() -> Iterator[None]:
    """Delete everything materialized within a ``with`` block or decorated function on exit.

    Any result that outlives the scope must be written elsewhere.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_current_job.reset, _current_job.set(cleanup_stack))
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        rows.write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()
