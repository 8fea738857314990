"""Parse each producer run's configured locations and resolve their coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from skytally.functions import named
from skytally.functions.strict_json import decode_json
from skytally.ingest.responses import CALL_FAILURE_REASON
from skytally.schemas import (
    DEFAULT_POLL_MINUTES,
    DOUBLE,
    LOCATION_KEY,
    LONG,
    TEXT,
    make_schema,
)

CONFIG_SCHEMA = make_schema(
    update_interval_minutes=LONG, cities=ArrayType(make_schema(city=TEXT, state=TEXT))
)

GEOCODE_RESPONSE_SCHEMA = make_schema(
    results=ArrayType(
        make_schema(
            latitude=DOUBLE, longitude=DOUBLE, name=TEXT, admin1=TEXT, country_code=TEXT
        )
    )
)

_ENTRY_COLUMNS = ("run_id", "position", *LOCATION_KEY)

_CONFIGURED_INTERVAL = "decoded.update_interval_minutes"
_POLL_INTERVAL_EXPR = f"IF({_CONFIGURED_INTERVAL} > 0, {_CONFIGURED_INTERVAL}, {DEFAULT_POLL_MINUTES}) AS interval_minutes"


def read_locations(runs: DataFrame) -> DataFrame:
    """Return one row per `cities` entry of each valid configuration, with the poll interval.

    Missing names become empty strings. A missing or non-positive interval uses the default.
    """
    return (
        _decode_configs(runs)
        .filter("flaw IS NULL")
        .selectExpr(
            "run_id",
            _POLL_INTERVAL_EXPR,
            "posexplode(decoded.cities) AS (position, entry)",
        )
        .select(
            "run_id",
            "position",
            *named(city="nvl(entry.city, '')", state="nvl(entry.state, '')"),
            "interval_minutes",
        )
    )


def poll_intervals(runs: DataFrame) -> DataFrame:
    """Return the start time and `interval_minutes` of each run with a valid configuration."""
    return (
        _decode_configs(runs)
        .filter("flaw IS NULL")
        .selectExpr("run_id", "started_at", _POLL_INTERVAL_EXPR)
    )


def invalid_configurations(runs: DataFrame) -> DataFrame:
    """Return the runs with an invalid configuration, with the error in `detail`."""
    invalid = _decode_configs(runs).filter("flaw IS NOT NULL")
    return invalid.selectExpr("run_id", "started_at", "flaw AS detail")


def geocoded_entries(runs: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Return each configured entry with its coordinates, or the `reason` geocoding failed.

    Uses the first candidate in the run's first usable response. The lookup is by city name only, so
    cities with the same name share coordinates; `found_in` is the matched candidate's state.
    """
    no_results_expr = "IF(nvl(array_size(decoded.results), 0) = 0, 'no_results', NULL)"
    best_responses = (
        geocodes.select(
            "geocode_id",
            "run_id",
            "city",
            "status",
            decode_json("body", GEOCODE_RESPONSE_SCHEMA),
        )
        .select(
            "*",
            *named(
                reason=f"coalesce({CALL_FAILURE_REASON}, {no_results_expr})",
                candidate="get(decoded.results, 0)",
            ),
        )
        .groupBy("run_id", "city")
        .agg(
            *named(
                answer="min(struct(reason IS NOT NULL, geocode_id, reason, candidate))"
            )
        )
    )
    return (
        read_locations(runs)
        .join(best_responses, ["run_id", "city"], "left")
        .select("*", *named(reason="IF(answer IS NULL, 'no_response', answer.reason)"))
        .select(
            *_ENTRY_COLUMNS,
            *named(
                lat="IF(reason IS NULL, nvl(answer.candidate.latitude, 0), NULL)",
                lon="IF(reason IS NULL, nvl(answer.candidate.longitude, 0), NULL)",
                found_in="IF(reason IS NULL, answer.candidate.admin1, NULL)",
            ),
            "reason",
        )
    )


def resolved_locations(entries: DataFrame) -> DataFrame:
    """Return the `geocoded_entries` rows that have coordinates."""
    return entries.filter("reason IS NULL").select(*_ENTRY_COLUMNS, "lat", "lon")


def unresolved_locations(entries: DataFrame) -> DataFrame:
    """Return the `geocoded_entries` rows without coordinates, with the failure `reason`."""
    return entries.filter("reason IS NOT NULL").select(*_ENTRY_COLUMNS, "reason")


def latest_coordinates(entries: DataFrame) -> DataFrame:
    """Return each location's `lat`, `lon` and `found_in` from the latest run that resolved it."""
    return (
        entries.filter("reason IS NULL")
        .groupBy(*LOCATION_KEY)
        .agg(*named(latest="max_by(struct(lat, lon, found_in), run_id)"))
        .select(*LOCATION_KEY, "latest.*")
    )


def failed_runs(runs: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the runs with nothing to poll because none of their `geocoded_entries` resolved."""
    reason_expr = """CASE WHEN flaw IS NOT NULL THEN 'invalid_config'
                     WHEN nvl(array_size(decoded.cities), 0) = 0 THEN 'no_locations'
                     ELSE 'nothing_resolved' END"""
    resolved_run_ids = entries.filter("reason IS NULL").select("run_id").distinct()
    failed = _decode_configs(runs.join(resolved_run_ids, "run_id", "left_anti"))
    return failed.select("run_id", "started_at", *named(reason=reason_expr))


def _decode_configs(runs: DataFrame) -> DataFrame:
    return runs.select("run_id", "started_at", decode_json("config", CONFIG_SCHEMA))
