"""Forecast weather conditions with a per-location Markov chain, starting at the latest reading."""

from pyspark.sql import DataFrame

from skytally.functions import named
from skytally.operators.segments import READING_ORDER, with_previous
from skytally.schemas import LOCATION_KEY


def condition_outlook(readings: DataFrame, steps: int = 12) -> DataFrame:
    """Return the probability of each condition at each of a location's next `steps` polls.

    A condition with no observed outgoing transitions is treated as an absorbing state. Chain size
    depends on the number of labels, not the history length, so each is iterated within one row.
    """
    next_distribution = """map_from_entries(transform(chain, condition -> struct(
        condition.summary,
        aggregate(
            condition.ways_in,
            IF(condition.departures = 0, element_at(path, -1)[condition.summary], 0D),
            (total, way) -> total + element_at(path, -1)[way.origin] * way.chance))))"""
    # Only the last reading has no successor, so visits - departures is 1 for its condition, else 0.
    initial_distribution = """map_from_entries(transform(chain, condition -> struct(
        condition.summary, double(condition.visits - condition.departures))))"""
    distributions = f"""aggregate(sequence(1, {steps:d}), array({initial_distribution}),
                         (path, step) -> array_append(path, {next_distribution}))"""
    return (
        _build_markov_chains(readings)
        .selectExpr(*LOCATION_KEY, f"posexplode({distributions}) AS (step, outlook)")
        .selectExpr(*LOCATION_KEY, "step", "explode(outlook) AS (summary, probability)")
        .filter("step > 0 AND probability > 0")
    )


def _build_markov_chains(readings: DataFrame) -> DataFrame:
    """Collect each location's conditions with their `visits`, `departures` and `ways_in`."""
    transition_probability = (
        "times / sum(times) OVER (PARTITION BY city, state, origin)"
    )
    return (
        with_previous(
            readings.select(*LOCATION_KEY, *READING_ORDER, "summary"), "summary"
        )
        .groupBy(
            *LOCATION_KEY, *named(origin="previous_summary", destination="summary")
        )
        .agg(*named(times="count(*)"))
        .repartition(*LOCATION_KEY)
        .select("*", *named(chance=transition_probability))
        .selectExpr(
            *LOCATION_KEY,
            """stack(2,
                destination, times, 0L, IF(origin IS NULL, NULL, struct(origin, chance)),
                origin, 0L, times, NULL
            ) AS (summary, visits, departures, way_in)""",
        )
        .filter("summary IS NOT NULL")
        .groupBy(*LOCATION_KEY, "summary")
        .agg(
            *named(
                visits="sum(visits)",
                departures="sum(departures)",
                ways_in="sort_array(collect_list(way_in))",
            )
        )
        .groupBy(*LOCATION_KEY)
        .agg(*named(chain="collect_list(struct(summary, visits, departures, ways_in))"))
    )
