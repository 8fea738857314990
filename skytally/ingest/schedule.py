"""Reconcile each producer run's scheduled poll rounds with the recorded API calls."""

from pyspark.sql import DataFrame

from skytally.functions import named
from skytally.functions.clock import MICROS_PER_MINUTE, micros_between
from skytally.ingest.locations import (
    geocoded_entries,
    poll_intervals,
    resolved_locations,
)
from skytally.operators.joins import SaltingPlan
from skytally.schemas import LOCATION_KEY
from skytally.session import materialize

_ROUND_KEY = ["run_id", "round_number"]


def poll_schedule(
    runs: DataFrame, geocodes: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the due time, expected and actual calls, and first-call delay per run and round.

    A run polls each resolved entry at startup and after every interval. Responses are assigned to
    rounds by fetch time, regardless of outcome. The output spans a run's first to last round with a
    response, so skipped rounds appear with zero calls. Calls are reconciled with entries per
    location, so a round can have both missing and unexpected calls.
    """
    entry_counts = materialize(
        resolved_locations(geocoded_entries(runs, geocodes))
        .groupBy("run_id", *LOCATION_KEY)
        .agg(*named(entries="count(*)"))
    )
    expected_calls = entry_counts.groupBy("run_id").agg(
        *named(expected_calls="sum(entries)")
    )
    run_schedules = materialize(poll_intervals(runs).join(expected_calls, "run_id"))
    elapsed_minutes = (
        f"{micros_between('started_at', 'fetched_at')} DIV {MICROS_PER_MINUTE}"
    )
    calls = responses.select(
        "response_id", "run_id", *LOCATION_KEY, "fetched_at"
    ).distinct()
    polled_rounds = (
        SaltingPlan.of(responses, "run_id")
        .join(calls, run_schedules, "response_id", "inner")
        .filter("fetched_at >= started_at")
        .groupBy(
            "run_id",
            *LOCATION_KEY,
            *named(round_number=f"{elapsed_minutes} DIV interval_minutes"),
        )
        .agg(*named(calls="count(*)", first_at="min(fetched_at)"))
        .join(entry_counts, ["run_id", *LOCATION_KEY], "left")
        .groupBy(*_ROUND_KEY)
        .agg(
            *named(
                calls="sum(calls)",
                as_planned="sum(least(calls, nvl(entries, 0)))",
                first_at="min(first_at)",
            )
        )
    )
    due_at = "started_at + round_number * interval_minutes * INTERVAL 1 MINUTE"
    return (
        _with_empty_rounds(polled_rounds)
        .join(run_schedules, "run_id")
        .select(
            *_ROUND_KEY,
            "interval_minutes",
            *named(
                due_at=due_at,
                expected_calls="expected_calls",
                calls="nvl(made.calls, 0)",
                missing_calls="expected_calls - nvl(made.as_planned, 0)",
                unexpected_calls="nvl(made.calls - made.as_planned, 0)",
                delay_seconds=f"{micros_between(f'({due_at})', 'made.first_at')} / 1000000",
            ),
        )
    )


def _with_empty_rounds(rounds: DataFrame) -> DataFrame:
    """Fill gaps in each run's rounds. `made` holds the call statistics, or null for a gap."""
    next_round = "lead(round_number) OVER (PARTITION BY run_id ORDER BY round_number)"
    return (
        rounds.select("*", *named(until=f"nvl({next_round} - 1, round_number)"))
        .selectExpr("*", "explode(sequence(round_number, until)) AS number")
        .selectExpr(
            "run_id",
            "number AS round_number",
            "IF(number = round_number, struct(calls, as_planned, first_at), NULL) AS made",
        )
    )
