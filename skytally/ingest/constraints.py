"""Validate messages against the table constraints and route failures to dead letters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from skytally.functions import settled
from skytally.ingest.messages import EVENT_FIELDS, decode_messages
from skytally.schemas import (
    MESSAGE_ID_COLUMNS,
    MESSAGES_SCHEMA,
    TEXT,
    TEXT_LIMITS,
    TIME,
    make_schema,
)

# Rejected messages keep their raw bytes so they can be repaired and replayed.
DEAD_LETTERS = make_schema(MESSAGES_SCHEMA, reason=TEXT, detail=TEXT)


def cast_to_stored_type(field: StructField) -> str:
    """Build SQL that casts a field to its stored type, or to null if the value does not fit.

    Decimals round half away from zero. Text is truncated to its length limit;
    `first_constraint_violation` rejects values that would lose anything but trailing spaces.
    """
    if field.dataType == TEXT:
        return f"substr({field.name}, 1, {TEXT_LIMITS[field.name]})"
    return f"try_cast({field.name} AS {field.dataType.simpleString()})"


def first_constraint_violation(fields: StructType) -> str:
    """Build SQL describing the first constraint a row's non-null values violate, or null."""
    rules = {
        "humidity is outside 0 to 100": "try_cast(humidity AS BIGINT) NOT BETWEEN 0 AND 100"
    }
    for field in fields:
        name = field.name
        if field.dataType == TEXT:
            limit = TEXT_LIMITS[name]
            rules[f"{name} is longer than {limit} characters"] = (
                f"length(rtrim({name})) > {limit}"
            )
        elif field.dataType != TIME:
            rules[f"{name} does not fit {field.dataType.simpleString()}"] = (
                f"{name} IS NOT NULL AND {cast_to_stored_type(field)} IS NULL"
            )
    cases = " ".join(
        f"WHEN {condition} THEN '{error}'" for error, condition in rules.items()
    )
    return f"CASE {cases} END"


def first_missing_field(fields: StructType) -> str:
    """Build SQL that reports the first null field, or null if all fields are present."""
    cases = " ".join(
        f"WHEN {name} IS NULL THEN '{name} is missing'" for name in fields.names
    )
    return f"CASE {cases} END"


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode and validate each message. Stateless, so it also works on streaming DataFrames.

    Valid messages have a null `reason` and their fields cast to the stored types. Rejected messages
    have a `reason` and a `detail`, and are the only ones that keep their raw value.
    """
    envelope_columns = [name for name in messages.columns if name != "msg_value"]
    decimal_fields = [
        field for field in EVENT_FIELDS if isinstance(field.dataType, DecimalType)
    ]
    return (
        decode_messages(messages)
        .withColumns(
            {
                field.name: F.expr(_round_from_raw_digits(field))
                for field in decimal_fields
            }
        )
        .select(
            "*",
            settled(
                objection=f"coalesce(detail, {first_constraint_violation(EVENT_FIELDS)})"
            ),
        )
        .selectExpr(
            *envelope_columns,
            "nvl2(objection, msg_value, NULL) AS msg_value",
            *[
                f"{cast_to_stored_type(field)} AS {field.name}"
                for field in EVENT_FIELDS
            ],
            "nvl2(objection, nvl(reason, 'constraint'), NULL) AS reason",
            "objection AS detail",
        )
    )


def accepted_events(validated: DataFrame) -> DataFrame:
    """Return the message ID columns and event fields of messages that passed validation."""
    return validated.filter("detail IS NULL").selectExpr(
        *MESSAGE_ID_COLUMNS, *EVENT_FIELDS.names
    )


def dead_letters(validated: DataFrame) -> DataFrame:
    """Return the rejected messages in the `DEAD_LETTERS` schema."""
    return validated.filter("detail IS NOT NULL").selectExpr(*DEAD_LETTERS.names)


def format_dead_letters(rejected: DataFrame) -> DataFrame:
    """Return dead letters with their key and value decoded as UTF-8 text."""
    return rejected.selectExpr(
        *MESSAGE_ID_COLUMNS,
        "reason",
        "detail",
        "make_valid_utf8(string(msg_key)) AS raw_key",
        "make_valid_utf8(string(msg_value)) AS raw_value",
    )


def _round_from_raw_digits(field: StructField) -> str:
    """Build SQL that rounds a measure from its raw JSON digits when it is near a rounding tie.

    Only there is a double too imprecise to determine the direction. Other values are unchanged.
    """
    name, scale = field.name, field.dataType.scale
    decimal_expr = f"from_json(string(msg_value), '{name} DECIMAL(18, {scale})').{name}"
    is_near_tie = f"abs(abs({name}) * {10**scale} % 1 - 0.5D) < 1e-6"
    return f"IF({is_near_tie}, nvl(double({decimal_expr}), {name}), {name})"
