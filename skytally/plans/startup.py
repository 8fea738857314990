"""Producer startup: read the configuration and resolve the locations to poll."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from skytally.ingest import locations
from skytally.schemas import LOCATION_KEY
from skytally.session import materialize, run_concurrently
from skytally.sources.exports import export

# Key columns identifying the run and location of an API call.
POLLED_LOCATION_KEY = ("run_id", *LOCATION_KEY)


class NoResolvedLocationsError(RuntimeError):
    """No configured location could be resolved."""


class PolledLocations:
    """The locations polled by each run, including those from late-arriving runs or geocodes.

    Args:
        read_runs: Returns the current producer runs on each call.
        read_geocodes: Returns the current geocoder responses on each call.
        output: Output directory for the `resolve_locations` reports.
        arriving_geocodes: The geocoder responses as a stream. If given, a late geocode is processed
            on arrival; otherwise it is processed when its run's next response arrives.

    Raises:
        NoResolvedLocationsError: If no location can be resolved at startup.
    """

    def __init__(
        self,
        read_runs: Callable[[], DataFrame],
        read_geocodes: Callable[[], DataFrame],
        output: str,
        arriving_geocodes: DataFrame | None = None,
    ):
        self.arriving_geocodes = arriving_geocodes
        self._sources = (read_runs, read_geocodes)
        self._at_start = resolve_locations(read_runs(), read_geocodes(), output).select(
            *POLLED_LOCATION_KEY
        )
        if self._at_start.isEmpty():
            raise NoResolvedLocationsError(
                f"No location resolves; see the reports in {output}."
            )

    def covering(self, calls: DataFrame) -> DataFrame:
        """Return distinct resolved run-location keys, including all in `calls` that now resolve."""
        pending_runs = (
            calls.select(*POLLED_LOCATION_KEY)
            .distinct()
            .join(self._at_start, [*POLLED_LOCATION_KEY], "left_anti")
        )
        pending_runs = pending_runs.select("run_id").distinct()
        runs, geocodes = (
            read().join(pending_runs, "run_id", "left_semi") for read in self._sources
        )
        resolved_df = locations.resolved_locations(
            locations.geocoded_entries(runs, geocodes)
        )
        return self._at_start.union(resolved_df.select(*POLLED_LOCATION_KEY)).distinct()


def read_configurations(runs: DataFrame, output: str) -> DataFrame:
    """Return the configured locations and export `invalid_configurations` to `output`."""
    export(locations.invalid_configurations(runs), output, "invalid_configurations")
    return locations.read_locations(runs)


def resolve_locations(runs: DataFrame, geocodes: DataFrame, output: str) -> DataFrame:
    """Return resolved locations and export `unresolved_locations` and `failed_runs` to `output`."""
    entries = materialize(locations.geocoded_entries(runs, geocodes))
    reports = {
        "unresolved_locations": locations.unresolved_locations(entries),
        "failed_runs": locations.failed_runs(runs, entries),
    }
    run_concurrently(
        runs.sparkSession,
        [partial(export, df, output, name) for name, df in reports.items()],
    )
    return locations.resolved_locations(entries)
