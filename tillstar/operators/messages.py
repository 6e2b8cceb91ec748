"""JSON serialization and deserialization of sale events."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    current_timestamp,
    expr,
    from_json,
    lit,
    transform_values,
    try_validate_utf8,
)

from tillstar.functions.costly import prevent_filter_pushdown
from tillstar.model import EVENT_FIELDS, NUMERIC_FIELDS, to_ddl

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
# Keys of the JSON envelope that wraps a payload. They are random so that a payload cannot spoof the envelope.
_ITEMS_KEY, _END_KEY = (
    f"{prefix}_{secrets.token_hex(12)}" for prefix in ("items", "end")
)


def json_payload(fields: dict[str, str] = EVENT_FIELDS) -> Column:
    """Serialize the fields, in order, to a UTF-8 JSON object with explicit nulls."""
    struct_fields = ", ".join(f"`{name}`" for name in fields)
    return expr(
        f"cast(to_json(struct({struct_fields}), map('ignoreNullFields', 'false')) AS binary)"
    )


def encode(events_df: DataFrame, fields: dict[str, str] = EVENT_FIELDS) -> DataFrame:
    """Encode each event as a message. If the `sent_at` column is missing, it defaults to the current timestamp."""
    sent_at = col("sent_at") if "sent_at" in events_df.columns else current_timestamp()
    return events_df.select(
        "seq", sent_at.alias("sent_at"), json_payload(fields).alias("payload")
    )


def parse_messages(
    messages_df: DataFrame, fields: dict[str, str] = EVENT_FIELDS
) -> DataFrame:
    """Parse and validate each message in one pass, adding `reason`, `field_name` and the typed fields.

    `reason` is null for a valid message. Otherwise it is `empty`, `not_object` (not UTF-8, or not
    exactly one strict JSON object) or `bad_field`, in which case `field_name` is the first numeric field
    that is neither null nor a number that fits its type. Missing keys are null; unknown keys are ignored.
    """
    numeric_fields = {
        name: dtype for name, dtype in fields.items() if dtype != "string"
    }
    typed_df = _with_typed_fields(messages_df, fields)
    cases = " ".join(
        f"WHEN {_is_bad_field(name, dtype)} THEN '{name}'"
        for name, dtype in numeric_fields.items()
    )
    validated_df = typed_df.withColumn(
        "field_name", expr(f"CASE {cases} END" if cases else "cast(NULL AS string)")
    )
    reason = expr("""
        CASE WHEN coalesce(length(payload), 0) = 0 THEN 'empty'
             WHEN _object IS NULL THEN 'not_object'
             WHEN field_name IS NOT NULL THEN 'bad_field'
        END""")
    return validated_df.withColumn("reason", prevent_filter_pushdown(reason)).drop(
        "_object"
    )


def get_valid_events(parsed_df: DataFrame) -> DataFrame:
    """Return the valid events from the output of `parse_messages`."""
    return parsed_df.filter("reason IS NULL").drop("payload", "reason", "field_name")


def decode(messages_df: DataFrame, fields: dict[str, str] = EVENT_FIELDS) -> DataFrame:
    """Decode messages into typed events, dropping invalid messages."""
    return get_valid_events(parse_messages(messages_df, fields))


def decode_permissive(messages_df: DataFrame) -> DataFrame:
    """Decode each message that is a JSON object into a typed event, setting invalid fields to null."""
    null_if_invalid = {
        name: expr(f"if({_is_bad_field(name, dtype)}, NULL, `{name}`)")
        for name, dtype in NUMERIC_FIELDS.items()
    }
    return (
        _with_typed_fields(messages_df, EVENT_FIELDS)
        .filter("_object IS NOT NULL")
        .withColumns(null_if_invalid)
        .drop("_object", "payload")
    )


def extract_top_level_entries(messages_df: DataFrame) -> DataFrame:
    """Return `seq` and `entries`, a string map of top-level values, for each message that is one strict JSON object."""
    objects_df = _with_json_object(messages_df, {}).filter("_object IS NOT NULL")
    return objects_df.select(
        "seq",
        from_json(col("payload").cast("string"), "map<string, string>").alias(
            "entries"
        ),
    )


def json_entries() -> Column:
    """Parse the payload into a map of variants. Variants reject duplicate keys, so such payloads yield strings."""
    text = try_validate_utf8(col("payload").cast("string"))
    string_entries = transform_values(
        from_json(text, "map<string, string>"), lambda _, value: value.cast("variant")
    )
    return coalesce(from_json(text, "map<string, variant>"), string_entries)


def is_malformed() -> Column:
    """Return whether a parsed message has a non-empty payload that cannot be decoded."""
    return expr("coalesce(reason != 'empty', false)")


def payload_size() -> Column:
    """Return the payload length, or 0 if the payload is null."""
    return expr("cast(coalesce(length(payload), 0) AS bigint)")


def _with_typed_fields(messages_df: DataFrame, fields: dict[str, str]) -> DataFrame:
    cast_exprs = (
        f"try_cast(_object.`{name}` AS {dtype}) AS `{name}`"
        for name, dtype in fields.items()
    )
    return _with_json_object(messages_df, fields).selectExpr("*", *cast_exprs)


def _with_json_object(messages_df: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Add the parsed payload as `_object`, which is null unless the payload is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the payload is wrapped
    in an array and followed by a sentinel, which is the second item only if the payload is one complete
    value. Numeric fields are read as variants to preserve their original JSON type.
    """
    read_types = {
        name: dtype if dtype == "string" else "variant"
        for name, dtype in fields.items()
    }
    schema = f"{_ITEMS_KEY} array<struct<{to_ddl(read_types | {_END_KEY: 'boolean'})}>>, error string"
    text = try_validate_utf8(col("payload").cast("string"))
    items = f"_frame.{_ITEMS_KEY}"
    envelope = concat(
        lit(f'{{"{_ITEMS_KEY}":['), text, lit(f',{{"{_END_KEY}":true}}]}}')
    )
    parsed_df = messages_df.withColumn(
        "_frame",
        prevent_filter_pushdown(from_json(envelope, schema, _STRICT_JSON_OPTIONS)),
    )
    is_single_object = (
        f"_frame.error IS NULL AND size({items}) = 2 AND get({items}, 1).{_END_KEY}"
    )
    return parsed_df.withColumn(
        "_object", expr(f"CASE WHEN {is_single_object} THEN get({items}, 0) END")
    ).drop("_frame")


def _is_bad_field(name: str, dtype: str) -> str:
    """Build a SQL predicate for a non-null value that failed to cast or was cast from the wrong JSON type."""
    variant_type = f"schema_of_variant(_object.`{name}`)"
    is_wrong_type = (
        f"{variant_type} IN ('STRING', 'BOOLEAN')"
        if dtype.startswith("decimal")
        else f"{variant_type} != 'BIGINT'"
    )
    return f"if(`{name}` IS NULL, {variant_type} != 'VOID', {is_wrong_type})"
