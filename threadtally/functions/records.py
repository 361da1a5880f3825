"""Type casting and validation of API records, represented as string-to-string maps."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadtally.functions.times import parse_time_text
from threadtally.schemas import DEFAULT_KEY_MAPPING, Entity, KeyMapping

_INTEGER_TYPES = ("int", "bigint")
_INTEGER_PATTERN = r"\A-?\d+\z"


def cast_record(
    record: Column, entity: Entity, keys: KeyMapping = DEFAULT_KEY_MAPPING
) -> Column:
    """Cast a record to a struct of the entity's fields. Values that cannot be cast become null."""
    return F.struct(
        *(
            _cast_field(record[keys.get(name, name)], sql_type).alias(name)
            for name, sql_type in entity.fields.items()
        )
    )


def get_reject_reason(
    record: Column,
    typed_record: Column,
    entity: Entity,
    keys: KeyMapping = DEFAULT_KEY_MAPPING,
) -> Column:
    """Return the first reason a record fails validation, or null if it is valid.

    ``typed_record`` is the result of ``cast_record``, passed in to avoid casting twice.
    """
    json_key_by_field = {name: keys.get(name, name) for name in entity.fields}
    record_keys = F.map_keys(record)
    missing_field_checks = (
        ~F.array_contains(record_keys, key) for key in json_key_by_field.values()
    )
    bad_type_checks = (
        typed_record[name].isNull() & record[json_key_by_field[name]].isNotNull()
        for name, sql_type in entity.fields.items()
        if sql_type in _INTEGER_TYPES
    )
    reason = (
        F.when(record.isNull() | reduce(or_, missing_field_checks), "missing_field")
        .when(record[json_key_by_field[entity.key]].isNull(), "null_key")
        .when(reduce(or_, bad_type_checks), "bad_type")
    )
    if "posted" in entity.fields:
        reason = reason.when(typed_record["posted"].isNull(), "bad_timestamp")
    return reason


def parse_integer(text: Column, sql_type: str) -> Column:
    """Parse digits with an optional minus sign as ``sql_type``; null if invalid or out of range."""
    value = text.try_cast(sql_type)
    # Nearly every number round-trips through the cast unchanged and so skips the regex.
    return F.when((value.cast("string") == text) | text.rlike(_INTEGER_PATTERN), value)


def _cast_field(text: Column, sql_type: str) -> Column:
    if sql_type in _INTEGER_TYPES:
        return parse_integer(text, sql_type)
    return parse_time_text(text) if sql_type == "timestamp" else text
