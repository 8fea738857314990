"""Transform raw weather API responses into readings and next-hour forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from skytally.functions import named
from skytally.functions.clock import parse_minute_timestamp
from skytally.functions.strict_json import decode_json
from skytally.ingest.messages import encode_event
from skytally.schemas import (
    DOUBLE,
    FORECAST,
    LOCATION_KEY,
    LONG,
    READING,
    TEXT,
    make_schema,
)

# The fields the API reports for a single timestamp.
_DATA_POINT_SCHEMA = make_schema(
    time=TEXT,
    temperature_2m=DOUBLE,
    relative_humidity_2m=LONG,
    surface_pressure=DOUBLE,
    wind_speed_10m=DOUBLE,
    precipitation=DOUBLE,
    weather_code=LONG,
)

WEATHER_RESPONSE_SCHEMA = make_schema(
    current=_DATA_POINT_SCHEMA,
    hourly=make_schema(
        **{field.name: ArrayType(field.dataType) for field in _DATA_POINT_SCHEMA}
    ),
)

# The API field name for each measure. No unit conversion is needed.
_MEASURE_SOURCES = {
    "temperature_f": "temperature_2m",
    "humidity": "relative_humidity_2m",
    "pressure_hpa": "surface_pressure",
    "wind_speed_mph": "wind_speed_10m",
    "precipitation_inch": "precipitation",
}

# Event text: the fallback label for unmapped weather codes, and the two forecast summaries.
UNKNOWN_LABEL = "Unknown"
NO_CHANGE_SUMMARY = "Expect conditions to continue"
CHANGE_SUMMARY_TEMPLATE = "Expect weather to change - %s to %s"

# SQL for an API call's failure reason, or null on success. The body must already be decoded.
CALL_FAILURE_REASON = """CASE WHEN status IS NULL THEN 'transport'
                       WHEN status != 200 THEN 'http_status'
                       WHEN flaw IS NOT NULL THEN 'bad_json' END"""

_OBSERVED_AT = f"coalesce({parse_minute_timestamp('decoded.current.time')}, fetched_at)"
_OBSERVED_CODE = "nvl(decoded.current.weather_code, 0)"
# The hourly arrays start at the current hour, so the forecast is their second element.
_NEXT_HOUR_TEMPLATE = "get(decoded.hourly.{}, 1)"

# Field expressions for both event kinds, evaluated on the output of `_with_condition_labels`.
_COMMON_FIELDS = {
    "event_id": "concat_ws('-', 'evt', string(fetched_ns), city, state)",
    "city": "city",
    "state": "state",
}
_READING_FIELDS = {
    **_COMMON_FIELDS,
    **{
        name: f"nvl(decoded.current.{source}, 0)"
        for name, source in _MEASURE_SOURCES.items()
    },
    "weather_code": "observed_code",
    "summary": "observed_label",
    "recorded_at": _OBSERVED_AT,
}
_FORECAST_FIELDS = {
    **_COMMON_FIELDS,
    "current_at": _OBSERVED_AT,
    "current_weather_code": "observed_code",
    "current_summary": "observed_label",
    "forecast_hour": parse_minute_timestamp(_NEXT_HOUR_TEMPLATE.format("time")),
    "forecast_weather_code": "predicted_code",
    "forecast_summary": "predicted_label",
    **{
        name: f"nvl({_NEXT_HOUR_TEMPLATE.format(source)}, 0)"
        for name, source in _MEASURE_SOURCES.items()
    },
    "message": f"""IF(predicted_code = observed_code, '{NO_CHANGE_SUMMARY}',
                      format_string('{CHANGE_SUMMARY_TEMPLATE}', observed_label, predicted_label))""",
    "recorded_at": "fetched_at",
}
_WEATHER_CODE_EXPRS = {
    "observed": _OBSERVED_CODE,
    "predicted": f"nvl({_NEXT_HOUR_TEMPLATE.format('weather_code')}, 0)",
}


def decode_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses and add the `decoded` body and a failure `reason` (null if valid).

    Duplicates are identical in every column. Each valid response yields a reading. It also yields a
    forecast, flagged by `has_forecast`, if its first two hourly timestamps can be parsed.
    """

    def is_too_short(name: str) -> str:
        return f"nvl(array_size(decoded.hourly.{name}), 0) < 2"

    def has_valid_time(index: int) -> str:
        return f"{parse_minute_timestamp(f'get(decoded.hourly.time, {index})')} IS NOT NULL"

    hourly_error_expr = f"""CASE WHEN {is_too_short('time')} THEN 'few_hours'
                       WHEN {' OR '.join(map(is_too_short, _DATA_POINT_SCHEMA.names))} THEN 'short_hourly' END"""
    return (
        responses.selectExpr("* EXCEPT (body)", "IF(status = 200, body, NULL) AS body")
        .distinct()
        .select("*", decode_json("body", WEATHER_RESPONSE_SCHEMA))
        .select(
            "*", *named(reason=f"coalesce({CALL_FAILURE_REASON}, {hourly_error_expr})")
        )
        .select(
            "*",
            *named(
                has_forecast=f"reason IS NULL AND {has_valid_time(0)} AND {has_valid_time(1)}"
            ),
        )
        .drop("body", "flaw")
    )


def response_overview(decoded: DataFrame) -> DataFrame:
    """Return one flat row per response, with its failure reason or a summary of its values."""
    summary_exprs = {
        "time_text": "nvl(decoded.current.time, '')",
        "temperature_f": "nvl(decoded.current.temperature_2m, 0)",
        "humidity": "nvl(decoded.current.relative_humidity_2m, 0)",
        "weather_code": _OBSERVED_CODE,
        "hourly_points": "array_size(decoded.hourly.time)",
    }
    guarded_exprs = {
        name: f"IF(reason IS NULL, {expr}, NULL)"
        for name, expr in summary_exprs.items()
    }
    return decoded.select(
        "response_id", *LOCATION_KEY, "reason", *named(**guarded_exprs)
    )


def label_weather_codes(
    df: DataFrame, codes: DataFrame, code_column: str, label_column: str
) -> DataFrame:
    """Add `label_column` by looking up `code_column` in `codes`, defaulting to `Unknown`."""
    labels = codes.select(
        *named(**{code_column: "weather_code", label_column: "summary"})
    )
    labelled = df.join(labels, code_column, "left")
    return labelled.selectExpr(
        *df.columns, f"nvl({label_column}, '{UNKNOWN_LABEL}') AS {label_column}"
    )


def code_usage(decoded: DataFrame, codes: DataFrame) -> DataFrame:
    """Count current and hourly occurrences of each weather code, including unmapped codes."""
    counts = (
        decoded.filter("reason IS NULL")
        .selectExpr(
            f"posexplode(array({_OBSERVED_CODE}) || decoded.hourly.weather_code) AS (index, code)"
        )
        .groupBy(*named(weather_code="nvl(code, 0)"))
        .agg(
            *named(
                current_count="count_if(index = 0)", hourly_count="count_if(index > 0)"
            )
        )
    )
    labelled = label_weather_codes(counts, codes, "weather_code", "summary")
    return labelled.select("weather_code", "summary", "current_count", "hourly_count")


def current_events(decoded: DataFrame, codes: DataFrame, *carried: str) -> DataFrame:
    """Return the `carried` passthrough columns and the reading of each valid response.

    Missing values default to 0, and nothing is rounded or validated. An unparseable observation
    time falls back to the fetch time.
    """
    labelled = _with_condition_labels(
        decoded.filter("reason IS NULL"), codes, "observed"
    )
    return labelled.select(*carried, *named(**_READING_FIELDS))


def forecast_events(decoded: DataFrame, codes: DataFrame, *carried: str) -> DataFrame:
    """Return the `carried` passthrough columns and next-hour forecast of each response with one.

    The forecast shares the reading's event ID and uses the fetch time as `recorded_at`.
    """
    labelled = _with_condition_labels(
        decoded.filter("has_forecast"), codes, *_WEATHER_CODE_EXPRS
    )
    return labelled.select(*carried, *named(**_FORECAST_FIELDS))


def responses_to_messages(
    decoded: DataFrame, codes: DataFrame, *carried: str
) -> DataFrame:
    """Encode readings and forecasts as keyed messages, passing through the `carried` columns."""
    reading_expr = encode_event(READING, _READING_FIELDS)
    forecast_expr = encode_event(FORECAST, _FORECAST_FIELDS)
    return _with_condition_labels(
        decoded.filter("reason IS NULL"), codes, *_WEATHER_CODE_EXPRS
    ).selectExpr(
        f"inline(array({reading_expr}) || IF(has_forecast, array({forecast_expr}), array()))",
        *carried,
    )


def poll_outcomes(decoded: DataFrame) -> DataFrame:
    """Count successful and failed calls per poll. A call without a forecast is still a success."""
    return decoded.groupBy("poll_id").agg(
        *named(
            success="count_if(reason IS NULL)",
            failed="count(reason)",
            without_forecast="count_if(reason IS NULL AND NOT has_forecast)",
            first_fetched_at="min(fetched_at)",
            last_fetched_at="max(fetched_at)",
        )
    )


def _with_condition_labels(
    decoded: DataFrame, codes: DataFrame, *prefixes: str
) -> DataFrame:
    """Add `<prefix>_code` and `<prefix>_label` for each prefix (`observed` or `predicted`)."""
    for prefix in prefixes:
        with_code = decoded.select(
            "*", *named(**{f"{prefix}_code": _WEATHER_CODE_EXPRS[prefix]})
        )
        decoded = label_weather_codes(
            with_code, codes, f"{prefix}_code", f"{prefix}_label"
        )
    return decoded
