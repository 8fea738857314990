"""Strict JSON decoding without type coercion.

`from_json` is fast, but it coerces any value in a string field and does not report why parsing
failed. The few documents that fail or may have been coerced are re-parsed as a variant, which
preserves the original JSON types, and each known field is validated against the declared schema.
Missing fields, nulls and unknown fields always pass validation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from skytally.schemas import DOUBLE, LONG, TEXT, make_schema

_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                        'columnNameOfCorruptRecord', 'unparsed')"""

# Matches an array, object, number or boolean that `from_json` has coerced to a string.
_COERCED_VALUE_PATTERN = r'\A(?:[\[{"]|(?:[-+.0-9eE]+|true|false)\z)'

# Maps each declared type to its description in error messages and its accepted variant types.
_SCALAR_TYPES = {
    TEXT: ("a string", "'STRING'"),
    LONG: ("a 64-bit integer", "'BIGINT'"),
    DOUBLE: ("a number", "'BIGINT', 'DECIMAL', 'DOUBLE'"),
}


def decode_json(
    text: str, schema: StructType, value_col: str = "decoded", error_col: str = "flaw"
) -> Column:
    """Parse JSON into two columns for a `select`: `value_col` and `error_col` (null if valid).

    Both come from a single-row generator. Catalyst does not inline generators into downstream
    filters, so the JSON is parsed once no matter how many filters reference its fields.
    """
    schema_ddl = make_schema(schema, unparsed=TEXT).simpleString()
    parsed = f"from_json({text}, '{schema_ddl}', {_STRICT_JSON_OPTIONS})"
    parse_failed = "parsed IS NULL OR parsed.unparsed IS NOT NULL"
    type_error = _let(
        "document",
        f"try_parse_json({text})",
        _first_type_error(schema, "document", "$"),
    )
    error = f"""CASE WHEN {parse_failed} THEN nvl({type_error}, 'not a complete JSON object')
                       WHEN {_may_be_coerced(schema, "parsed")} THEN {type_error} END"""
    return F.expr(
        f"""inline(transform(array({parsed}),
                             parsed -> named_struct('{value_col}', parsed, '{error_col}', {error})))"""
    )


def _may_be_coerced(data_type: DataType, value: str) -> str:
    """Build a SQL predicate that detects possibly coerced strings in a `from_json` result."""
    if isinstance(data_type, StructType):
        predicates = [
            _may_be_coerced(field.dataType, f"{value}.`{field.name}`")
            for field in data_type
        ]
        return (
            " OR ".join(predicate for predicate in predicates if predicate != "false")
            or "false"
        )
    if isinstance(data_type, ArrayType):
        predicate = _may_be_coerced(data_type.elementType, "item")
        return (
            predicate
            if predicate == "false"
            else f"exists({value}, item -> {predicate})"
        )
    return (
        f"{value} RLIKE r'{_COERCED_VALUE_PATTERN}'" if data_type == TEXT else "false"
    )


def _first_type_error(data_type: DataType, value: str, path: str) -> str:
    """Build SQL that validates a variant against `data_type`, yielding an error message or null."""
    if isinstance(data_type, StructType):
        fields_ddl = ", ".join(f"`{field.name}`: VARIANT" for field in data_type)
        nested_errors = ", ".join(
            _first_type_error(
                field.dataType, f"members.`{field.name}`", f"{path}.{field.name}"
            )
            for field in data_type
        )
        error = _let(
            "members",
            f"try_cast({value} AS STRUCT<{fields_ddl}>)",
            f"IF(members IS NULL, '{path} is not an object', coalesce({nested_errors}))",
        )
    elif isinstance(data_type, ArrayType):
        nested_errors = f"transform(items, item -> {_first_type_error(data_type.elementType, 'item', f'{path}[]')})"
        error = _let(
            "items",
            f"try_cast({value} AS ARRAY<VARIANT>)",
            f"IF(items IS NULL, '{path} is not a list', array_min({nested_errors}))",
        )
    else:
        type_description, accepted_types = _SCALAR_TYPES[data_type]
        actual_type = f"substring_index(schema_of_variant({value}), '(', 1)"
        error = f"IF({actual_type} IN ({accepted_types}), NULL, '{path} is not {type_description}')"
    return f"IF({value} IS NULL OR is_variant_null({value}), NULL, {error})"


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates `value` once and binds it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"
