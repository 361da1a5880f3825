"""Monthly activity counts, maintained incrementally from the write logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadtally.operators import increments
from threadtally.operators.activity import union_activity
from threadtally.operators.frames import union_all
from threadtally.schemas import ARRIVAL_COLUMNS, COUNTS_SCHEMA, ENTITIES
from threadtally.session import run_concurrently
from threadtally.sources.landing import Landing
from threadtally.sources.scratch import cached
from threadtally.streaming.batches import start_foreach_batch
from threadtally.streaming.outputs import ChangelogTable, LiveTable, checkpoint_path

_ACTIVITY = ChangelogTable(
    "activity",
    "type string, id bigint, actor_id bigint, posted timestamp",
    key=["type", "id"],
    group_by="actor_id",
)
_NAMES = ChangelogTable("names", "actor_id bigint, username string", key=["actor_id"])
_COUNTS = LiveTable(
    "counts", COUNTS_SCHEMA, key=increments.CELL_KEY, is_present="count > 0"
)


def stream_monthly_activity(landing: Landing, output_dir: str) -> StreamingQuery:
    """Maintain combined post and reply counts per month and current display name.

    Each micro-batch updates only the counts affected by its inserts, edits and user renames.
    """
    users, posts, replies = map(landing.log_stream, ENTITIES)
    activity = union_activity(posts, replies, *ARRIVAL_COLUMNS)
    names = increments.get_name_versions(users)

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        is_profile = F.col("type").isNull()
        new_activity = batch_df.where(~is_profile).select(activity.columns)
        new_names = batch_df.where(is_profile).select(names.columns)
        activity_changes, name_changes = run_concurrently(
            spark,
            lambda: _ACTIVITY.book(new_activity, output_dir, batch_id),
            lambda: _NAMES.book(new_names, output_dir, batch_id),
        )
        rename_deltas = increments.get_rename_deltas(name_changes)
        count_deltas = increments.compute_count_deltas(
            old_activity=_ACTIVITY.entries(rename_deltas, output_dir, before=batch_id),
            activity_changes=activity_changes,
            name_changes=name_changes,
            new_names=_NAMES.touched_by(
                activity_changes, output_dir, before=batch_id + 1
            ),
        )
        with cached(count_deltas):
            existing_counts = _COUNTS.touched_by(
                count_deltas, output_dir, before=batch_id
            )
            updated_counts = increments.get_changed_cells(existing_counts, count_deltas)
            _COUNTS.update(
                updated_counts.withColumnRenamed("new_count", "count"),
                output_dir,
                batch_id,
            )

    return start_foreach_batch(
        union_all([activity, names]), checkpoint_path(output_dir), update_counts
    )


def read_monthly_activity(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return ``(month, username, count)`` as of the latest batch, excluding zero counts."""
    return _COUNTS.read(spark, output_dir)
