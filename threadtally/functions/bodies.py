"""Strict parsing of JSON response bodies.

``from_json`` alone is too permissive for an archive: it ignores text after the first value, returns
partial results for a malformed body, discards a whole array when one element has the wrong type,
and reformats a number such as 1.10 when reading it as a string.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadtally.functions.values import evaluate_once
from threadtally.schemas import Feed, to_ddl

# Record schemas that control which fields are kept. A map distinguishes a missing key from a null.
ALL_FIELDS_SCHEMA = "map<string, string>"
NO_FIELDS_SCHEMA = "struct<>"

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
    # With the default limits, one very long string or number would mark the whole body as corrupt.
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": "100000",
}

# Random sentinels, so that no body can contain them, accidentally or deliberately.
_ITEMS, _END, _AS_WRITTEN = (f"k{uuid.uuid4().hex}" for _ in range(3))

# JSON numbers that the parser would reformat: those with a fraction or exponent, and -0.
_LOSSY_NUMBER_PATTERN = (
    r"(?:-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?|-0)(?=\s*+[,\]}])"
)
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Matches the end of such a number. Unlike the start of a value, it is rare and cheap to search for.
_LOSSY_NUMBER_PREFILTER = r"[-+.eE]\d(?<![^eE]-[1-9])\d*+\s*+[,\]}]"
_NEXT_LOSSY_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|{_JSON_STRING_PATTERN}|(?!{_LOSSY_NUMBER_PATTERN})[\d-]++)*+)({_LOSSY_NUMBER_PATTERN})'
_QUOTED_LOSSY_NUMBER_PATTERN = rf'"{_AS_WRITTEN}([^"]*)"|^{_AS_WRITTEN}'


def parse_body(
    body: Column, feed: Feed, record_schema: str = ALL_FIELDS_SCHEMA
) -> Column:
    """Parse a body into ``struct<records, profiles>``, or return null if it is invalid.

    A valid body is one complete JSON object with the feed's records array and, for timeline pages,
    the profiles key. Both fields are arrays of ``record_schema`` in source order, with a null for
    each element that is not an object. A page without posts ends pagination and yields no profiles.

    Numbers that the parser would reformat are quoted and tagged first, to preserve their text.
    """
    if record_schema != ALL_FIELDS_SCHEMA:
        return _parse_body_parts(body, feed, record_schema)

    def unquote_numbers(records: Column) -> Column:
        def unquote_value(_: Column, value: Column) -> Column:
            return F.regexp_replace(value, _QUOTED_LOSSY_NUMBER_PATTERN, "$1")

        return F.transform(
            records, lambda record: F.transform_values(record, unquote_value)
        )

    def parse(quoted: Column) -> Column:
        def restore_numbers(parts: Column) -> Column:
            profiles = (
                unquote_numbers(parts.profiles) if feed.profiles_key else parts.profiles
            )
            restored = _build_parts_struct(unquote_numbers(parts.records), profiles)
            return F.when(quoted.isNull() | parts.isNull(), parts).otherwise(restored)

        return evaluate_once(
            _parse_body_parts(F.coalesce(quoted, body), feed, record_schema),
            restore_numbers,
        )

    quoted_body = F.regexp_replace(
        body, _NEXT_LOSSY_NUMBER_PATTERN, f'$1"{_AS_WRITTEN}$2"'
    )
    return evaluate_once(
        F.when(body.rlike(_LOSSY_NUMBER_PREFILTER), quoted_body), parse
    )


def _parse_body_parts(body: Column, feed: Feed, record_schema: str) -> Column:
    """Parse a body in a single pass, falling back to per-element parsing only if that fails."""

    def validate(parts: Column) -> Column:
        is_valid = parts.records.isNotNull()
        if feed.profiles_key:
            keys = F.map_keys(F.from_json(body, ALL_FIELDS_SCHEMA, _JSON_OPTIONS))
            is_valid &= parts.profiles.isNotNull() | F.array_contains(
                keys, feed.profiles_key
            )
        profiles = F.when(F.size(parts.records) > 0, parts.profiles)
        return F.when(is_valid, _build_parts_struct(parts.records, profiles))

    regular_parts = _parse_regular_body(body, feed, record_schema)
    return evaluate_once(
        F.coalesce(regular_parts, _parse_irregular_body(body, feed, record_schema)),
        validate,
    )


def _parse_regular_body(body: Column, feed: Feed, record_schema: str) -> Column:
    """Parse a body in which every record is an object or null. Return null for any other body."""
    fields = {feed.records_key: f"array<{record_schema}>"}
    if feed.profiles_key:
        fields[feed.profiles_key] = f"map<string, {record_schema}>"

    def extract_parts(value: Column) -> Column:
        profiles = (
            F.map_values(value[feed.profiles_key]) if feed.profiles_key else F.array()
        )
        return _build_parts_struct(value[feed.records_key], profiles)

    return _parse_json_object(body, fields, extract_parts)


def _parse_irregular_body(body: Column, feed: Feed, record_schema: str) -> Column:
    """Parse a body whose records array or profiles map may contain arbitrary JSON values."""

    def extract_records(element_type: str) -> Column:
        fields = {feed.records_key: f"array<{element_type}>"}
        return _parse_json_object(body, fields, lambda value: value[feed.records_key])

    def extract_profiles(element_type: str) -> Column:
        fields = {feed.profiles_key: f"map<string, {element_type}>"}
        return _parse_json_object(
            body, fields, lambda value: F.map_values(value[feed.profiles_key])
        )

    def parse_record(text: Column, variant: Column) -> Column:
        # The variant distinguishes an object from a string that contains a serialised object.
        is_object = text.startswith("{") & ~is_json_string(variant)
        return F.when(is_object, F.from_json(text, record_schema, _JSON_OPTIONS))

    def parse_elements(extract: Callable[[str], Column]) -> Column:
        return F.zip_with(
            extract("string"), F.coalesce(extract("variant"), F.array()), parse_record
        )

    return _build_parts_struct(
        parse_elements(extract_records),
        parse_elements(extract_profiles) if feed.profiles_key else F.array(),
    )


def is_json_string(variant: Column) -> Column:
    """Return whether a variant holds a JSON string; false for null."""
    return F.schema_of_variant(variant).eqNullSafe("STRING")


def _parse_json_object(
    text: Column, fields: Mapping[str, str], extract: Callable[[Column], Column]
) -> Column:
    """Parse ``text`` and apply ``extract`` if it is exactly one JSON object matching ``fields``.

    The text is wrapped in an array with an end sentinel, which forces the parser to consume all of
    it. Input that closes the array early leaves the sentinel outside and is rejected.
    """
    wrapped = F.concat(F.lit(f'{{"{_ITEMS}":['), text, F.lit(f',{{"{_END}":true}}]}}'))
    quoted_fields = {
        "`" + name.replace("`", "``") + "`": sql_type
        for name, sql_type in fields.items()
    }
    schema = f"{_ITEMS} array<struct<{to_ddl(quoted_fields)}, {_END} boolean>>, damaged string"

    def unwrap(parsed: Column) -> Column:
        items = parsed[_ITEMS]
        is_valid = (
            parsed.damaged.isNull() & (F.size(items) == 2) & F.get(items, 1)[_END]
        )
        return F.when(is_valid, extract(items[0]))

    return evaluate_once(F.from_json(wrapped, schema, _JSON_OPTIONS), unwrap)


def _build_parts_struct(records: Column, profiles: Column) -> Column:
    return F.struct(records.alias("records"), profiles.alias("profiles"))
