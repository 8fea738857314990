"""Encode and decode events as keyed JSON messages, with one topic per event kind."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DecimalType, StructField, StructType

from skytally.functions import named, settled
from skytally.functions.clock import parse_rfc3339, format_rfc3339
from skytally.functions.strict_json import decode_json
from skytally.schemas import (
    DOUBLE,
    EVENT_KINDS,
    FORECAST,
    INT,
    LONG,
    MEASURES_SCHEMA,
    READING,
    TEXT,
    TIME,
    EventKind,
    outside_name,
    make_schema,
)

# Union of the reading and forecast fields. Fields that do not apply to a message's topic are null.
EVENT_FIELDS = make_schema(
    StructType([field for field in READING.fields if field.name != "recorded_at"]),
    StructType(
        [field for field in FORECAST.fields if field.name not in READING.fields.names]
    ),
    recorded_at=TIME,
)

# Defaults for missing or null fields. Numeric fields default to 0.
_ZERO_VALUES = {TEXT: "''", TIME: "'0001-01-01T00:00:00Z'"}


def encode_event(kind: EventKind, field_exprs: Mapping[str, str]) -> str:
    """Build SQL for an event's `topic`, `msg_key` and `msg_value` from its field expressions.

    Messages are keyed by location so the broker preserves their order per location.
    """

    def encode_field(field: StructField) -> str:
        value = (
            format_rfc3339(field_exprs[field.name])
            if field.dataType == TIME
            else field_exprs[field.name]
        )
        return f"'{outside_name(field.name)}', {value}"

    json_expr = f"to_json(named_struct({', '.join(map(encode_field, kind.fields))}))"
    # `to_json` writes an overflowed double as the string "Infinity". Rewrite it as a JSON number.
    infinity_pattern = f'("(?:{"|".join(MEASURES_SCHEMA.names)})":)"(-?)Infinity"'
    return f"""named_struct(
        'topic', '{kind.topic}',
        'msg_key', binary(concat({field_exprs["city"]}, ',', {field_exprs["state"]})),
        'msg_value', binary(regexp_replace({json_expr}, '{infinity_pattern}', r'$1$2\\1e999')))"""


def filter_by_topic(messages: DataFrame, kind: EventKind) -> DataFrame:
    """Return the messages on the given event kind's topic."""
    return messages.filter(f"topic = '{kind.topic}'")


def deduplicate_messages(deliveries: DataFrame) -> DataFrame:
    """Drop duplicate deliveries of a message, which are identical in every column."""
    return deliveries.distinct()


def decode_messages(messages: DataFrame, *, fill_missing: bool = True) -> DataFrame:
    """Decode each message into `EVENT_FIELDS`, setting `reason` and `detail` on failure.

    Values are not rounded, and the only range check is for double overflow. Timestamps keep their
    wall-clock time and drop the offset. Missing fields get zero values if `fill_missing` is true.
    """
    parsed = messages
    for kind in EVENT_KINDS:
        json_expr = _case_by_topic({kind.topic: "string(msg_value)"})
        decoded_payload = decode_json(
            json_expr, _wire_schema(kind), kind.table, f"{kind.table}_flaw"
        )
        parsed = parsed.select("*", decoded_payload)

    field_exprs = {}
    error_columns = {kind.topic: f"{kind.table}_flaw" for kind in EVENT_KINDS}
    error_exprs = [_case_by_topic(error_columns, "'no table takes this topic'")]
    for field in EVENT_FIELDS:
        name = field.name
        if field.dataType == TIME:
            field_exprs[f"{name}_text"] = _decoded_field_expr(field, fill_missing)
            field_exprs[name] = parse_rfc3339(f"{name}_text")
            error_exprs.append(
                f"IF({name} IS NULL AND {name}_text IS NOT NULL,"
                f" '$.{outside_name(name)} is not an RFC 3339 time', NULL)"
            )
        else:
            field_exprs[name] = _decoded_field_expr(field, fill_missing)
        if isinstance(field.dataType, DecimalType):
            error_exprs.append(
                f"IF(abs({name}) = double('inf'), '$.{name} overflows a double', NULL)"
            )

    reason_expr = _case_by_topic(
        {kind.topic: "'undecodable'" for kind in EVENT_KINDS}, "'unknown_topic'"
    )
    return (
        parsed.select("*", *named(**field_exprs))
        .select("*", settled(detail=f"coalesce({', '.join(error_exprs)})"))
        .selectExpr(
            *messages.columns,
            *EVENT_FIELDS.names,
            f"nvl2(detail, {reason_expr}, NULL) AS reason",
            "detail",
        )
    )


def decoded_events(
    messages: DataFrame, *passthrough_columns: str, fill_missing: bool = True
) -> DataFrame:
    """Return `passthrough_columns` and `EVENT_FIELDS` for each successfully decoded message."""
    decoded = decode_messages(messages, fill_missing=fill_missing)
    return decoded.filter("detail IS NULL").selectExpr(
        *passthrough_columns, *EVENT_FIELDS.names
    )


def _case_by_topic(cases: dict[str, str], otherwise: str = "NULL") -> str:
    branches = " ".join(
        f"WHEN '{topic}' THEN {value}" for topic, value in cases.items()
    )
    return f"CASE topic {branches} ELSE {otherwise} END"


def _decoded_field_expr(field: StructField, fill_missing: bool) -> str:
    """Build SQL that reads a field from the decoded payload for the message's topic."""
    default = _ZERO_VALUES.get(field.dataType, "0") if fill_missing else "NULL"
    kinds_with_field = [kind for kind in EVENT_KINDS if field.name in kind.fields.names]
    name = outside_name(field.name)
    return _case_by_topic(
        {
            kind.topic: f"nvl({kind.table}.`{name}`, {default})"
            for kind in kinds_with_field
        }
    )


def _wire_schema(kind: EventKind) -> StructType:
    return make_schema(
        **{
            outside_name(field.name): _wire_type(field.dataType)
            for field in kind.fields
        }
    )


def _wire_type(stored_type: DataType) -> DataType:
    if isinstance(stored_type, DecimalType):
        return DOUBLE
    return LONG if stored_type == INT else TEXT
