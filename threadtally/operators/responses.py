"""Parse landed API responses into typed records and rejects.

A response is identified by ``seq``; rows with the same ``seq`` are duplicates. A record is
identified by ``seq`` and ``pos``, its zero-based index in the body, counting invalid records too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtally.functions.bodies import ALL_FIELDS_SCHEMA, is_json_string, parse_body
from threadtally.functions.records import get_reject_reason, cast_record
from threadtally.functions.times import cursor_text, parse_time_text
from threadtally.operators.frames import select_with_barrier, union_all
from threadtally.schemas import (
    ARRIVAL_COLUMNS,
    ENTITIES,
    FEEDS,
    POST,
    REPLY,
    REPLY_FEED,
    TIMELINE_FEED,
    USER,
    DEFAULT_KEY_MAPPING,
    Entity,
    Feed,
    KeyMapping,
    Responses,
    Tables,
)

WHOLE_RESPONSE_POS = -1


def without_copies(landed: DataFrame) -> DataFrame:
    """Deduplicate responses. The shuffle is cheaper than parsing and balances the parsing load."""
    return landed.dropDuplicates(["seq"])


def parse_bodies(
    landed: DataFrame, feed: Feed, record_schema: str = ALL_FIELDS_SCHEMA
) -> DataFrame:
    """Parse each ``body`` into its records and profiles, or null if it is malformed."""
    body = parse_body(F.col("body"), feed, record_schema).alias("body")
    return select_with_barrier(
        landed, *(name for name in landed.columns if name != "body"), body
    )


def raw_records(landed: DataFrame, feed: Feed) -> DataFrame:
    """Explode responses into one ``(record_type, seq, pos, record)`` row per record, valid or not.

    A malformed body produces one ``<feed>_response`` row at position ``WHOLE_RESPONSE_POS``. The
    ``line`` column is preserved for responses read from a landing folder.
    """
    response_columns = [name for name in ("seq", "line") if name in landed.columns]
    map_args = [F.lit(feed.entity.name), F.col("body.records")]
    if feed.profiles_key:
        map_args += [F.lit(USER.name), F.col("body.profiles")]
    records_by_type = F.when(F.col("body").isNotNull(), F.create_map(*map_args))
    return (
        parse_bodies(landed.select(*response_columns, "body"), feed)
        .select(
            *response_columns,
            F.explode_outer(records_by_type).alias("record_type", "records"),
        )
        .select(
            *response_columns,
            "record_type",
            F.posexplode_outer("records").alias("pos", "record"),
        )
        .where(F.col("pos").isNotNull() | F.col("record_type").isNull())
        .select(
            F.coalesce("record_type", F.lit(f"{feed.name}_response")).alias(
                "record_type"
            ),
            *response_columns,
            F.coalesce("pos", F.lit(WHOLE_RESPONSE_POS)).alias("pos"),
            "record",
        )
    )


def conform_records(
    raw: DataFrame, *entities: Entity, keys: KeyMapping = DEFAULT_KEY_MAPPING
) -> DataFrame:
    """Cast and validate raw records.

    The result has a ``reason`` column, which is null for valid records, and one struct column per
    entity, populated for rows of that type.
    """
    record = F.col("record")
    id_columns = [name for name in raw.columns if name != "record"]
    reasons = [F.when(F.col("pos") == WHOLE_RESPONSE_POS, "bad_response")]
    for entity in entities:
        is_of_type = F.col("record_type") == entity.name
        typed_record = F.when(is_of_type, cast_record(record, entity, keys))
        raw = select_with_barrier(raw, "*", typed_record.alias(entity.name))
        reasons.append(
            F.when(
                is_of_type, get_reject_reason(record, F.col(entity.name), entity, keys)
            )
        )
    reason = F.coalesce(*reasons).alias("reason")
    return select_with_barrier(
        raw, *id_columns, reason, *(entity.name for entity in entities)
    )


def validate_responses(
    responses: Responses, keys: KeyMapping = DEFAULT_KEY_MAPPING
) -> DataFrame:
    """Apply ``conform_records`` to all records in both feeds, parsing each body once.

    Duplicate responses are kept. Upserts ignore them, so ingestion avoids shuffling the bodies.
    A key mapped in ``keys`` is read under the service's name, and its default name is treated as
    an extra field.
    """
    body_keys = {key for feed in FEEDS for key in (feed.records_key, feed.profiles_key)}
    if unknown := keys.keys() - body_keys.union(
        *(entity.fields for entity in ENTITIES)
    ):
        raise ValueError(f"not keys of a response: {', '.join(sorted(unknown))}")
    pages, threads = (
        raw_records(df, feed.spelled(keys)) for df, feed in zip(responses, FEEDS)
    )
    return union_all(
        [
            conform_records(pages, USER, POST, keys=keys),
            conform_records(threads, REPLY, keys=keys),
        ]
    )


def get_valid_records(validated: DataFrame, entity: Entity) -> DataFrame:
    """Return the arrival columns and declared fields of an entity's valid records."""
    is_valid = (F.col("record_type") == entity.name) & F.col("reason").isNull()
    return validated.where(is_valid).select(*ARRIVAL_COLUMNS, f"{entity.name}.*")


def get_valid_tables(validated: DataFrame) -> Tables:
    """Apply ``get_valid_records`` to all three entities."""
    return Tables(*(get_valid_records(validated, entity) for entity in ENTITIES))


def reject_records(validated: DataFrame) -> DataFrame:
    """Return the distinct malformed responses and invalid records with their reject reasons."""
    return (
        validated.drop(*(entity.name for entity in ENTITIES))
        .dropna(subset="reason")
        .distinct()
    )


def scan_timeline(timeline: DataFrame) -> DataFrame:
    """Return every valid post record, including redeliveries."""
    return _scan(timeline, TIMELINE_FEED, POST)


def scan_users(timeline: DataFrame) -> DataFrame:
    """Return every valid profile record, including redeliveries.

    The id comes from the record itself, not from its key in the profiles map.
    """
    return _scan(timeline, TIMELINE_FEED, USER)


def scan_replies(threads: DataFrame) -> DataFrame:
    """Return every valid reply record, including redeliveries."""
    return _scan(threads, REPLY_FEED, REPLY)


def _scan(landed: DataFrame, feed: Feed, entity: Entity) -> DataFrame:
    raw = raw_records(without_copies(landed), feed).where(
        F.col("record_type") == entity.name
    )
    return get_valid_records(conform_records(raw, entity), entity)


def summarize_pages(timeline: DataFrame) -> DataFrame:
    """Summarize each timeline response in one row. Needs no shuffle, so it also works on streams.

    ``n_records`` is null for a malformed body. ``n_posts`` counts the valid posts and ``oldest`` is
    their minimum ``(posted, post_id)``.
    """

    def get_position(record: Column, typed_record: Column) -> Column:
        position = F.struct(
            *(typed_record[name].alias(name) for name in ("posted", "post_id"))
        )
        return F.when(get_reject_reason(record, typed_record, POST).isNull(), position)

    request_columns = ["seq", "account_id", "page_offset"]
    typed_records = F.transform(
        "body.records", lambda record: cast_record(record, POST)
    )
    positions = F.zip_with("body.records", typed_records, get_position).alias(
        "positions"
    )
    return select_with_barrier(
        parse_bodies(timeline, TIMELINE_FEED), *request_columns, positions
    ).select(
        *request_columns,
        F.array_size("positions").alias("n_records"),
        F.array_size(F.array_compact("positions")).cast("bigint").alias("n_posts"),
        F.array_min("positions").alias("oldest"),
    )


def extract_posted_texts(responses: Responses) -> DataFrame:
    """Extract the ``posted`` string from each post and reply record that has one, valid or not."""

    def extract_from_feed(landed: DataFrame, feed: Feed) -> DataFrame:
        return (
            parse_bodies(without_copies(landed), feed, "struct<posted: variant>")
            .select("seq", F.posexplode("body.records").alias("pos", "record"))
            .where(is_json_string(F.col("record.posted")))
            .select(
                F.lit(feed.entity.name).alias("type"),
                *ARRIVAL_COLUMNS,
                F.col("record.posted").cast("string").alias("posted_text"),
            )
        )

    return union_all(map(extract_from_feed, responses, FEEDS))


def normalize_posted(df: DataFrame) -> DataFrame:
    """Parse ``posted_text`` into a timestamp, epoch seconds and cursor text (null if invalid)."""
    return df.withColumn("posted", parse_time_text("posted_text")).withColumns(
        {
            "epoch_seconds": F.unix_seconds("posted"),
            "cursor_text": cursor_text("posted"),
        }
    )
