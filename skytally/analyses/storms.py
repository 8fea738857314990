"""Storm system detection: connected components of precipitation in space and time."""

from itertools import product

from pyspark.sql import DataFrame

from skytally.functions import named
from skytally.functions.clock import hour_start
from skytally.operators.components import connected_components, relabel
from skytally.schemas import LOCATION_KEY
from skytally.session import materialize

_CELL_KEY = ["hour", "lat", "lon"]

# Offsets to the 13 of a cell's 26 neighbours that sort after it; the rest are covered by symmetry.
_NEIGHBOUR_OFFSETS = [
    offset for offset in product((-1, 0, 1), repeat=3) if offset > (0, 0, 0)
]


def storm_systems(readings: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Return the origin, duration, extent and peak of each connected group of precipitation cells.

    A cell spans one degree by one degree by one clock hour, and diagonal cells count as adjacent.
    A system's origin is its first cell when ordered by hour, latitude and longitude.

    Args:
        readings: The stored readings.
        coordinates: `lat` and `lon` per location. Locations without coordinates are excluded.
    """
    grid_coords = coordinates.select(
        *LOCATION_KEY, *named(lat=_floor_degree("lat"), lon=_floor_degree("lon"))
    ).dropna()
    hourly_precip = materialize(
        readings.filter("precipitation_inch > 0")
        .groupBy(*LOCATION_KEY, *named(hour=hour_start("recorded_at")))
        .agg(*named(readings="count(*)", peak="max(precipitation_inch)"))
        .join(grid_coords, list(LOCATION_KEY))
    )
    cells = materialize(
        hourly_precip.select(*_CELL_KEY)
        .distinct()
        .select("*", *named(node="monotonically_increasing_id()"))
        .select("*", *named(day="datediff(date(hour), DATE '0000-01-01')"))
    )
    component_roots = connected_components(_build_adjacency_edges(cells))
    systems = relabel(
        cells.selectExpr(*_CELL_KEY, "node", "node AS system"),
        "system",
        component_roots,
    )
    return (
        hourly_precip.join(systems, _CELL_KEY)
        .groupBy("system")
        .agg(
            *named(
                origin="min(struct(hour, lat, lon))",
                last_hour="max(hour)",
                cells="count(DISTINCT node)",
                locations="count(DISTINCT city, state)",
                readings="sum(readings)",
                max_precip="double(max(peak))",
            )
        )
        .selectExpr(
            "origin.hour AS first_hour",
            "origin.lat AS origin_lat",
            "origin.lon AS origin_lon",
            "* EXCEPT (system, origin)",
        )
    )


def _floor_degree(coordinate: str) -> str:
    return f"try_cast(floor({coordinate}) AS INT)"


def _build_adjacency_edges(cells: DataFrame) -> DataFrame:
    """Build edges between adjacent cells, blocked by day so that the grid size bounds each block."""
    offset_structs = ", ".join(f"struct{offset}" for offset in _NEIGHBOUR_OFFSETS)
    neighbours = cells.selectExpr(
        "*", f"inline(array({offset_structs})) AS (later, north, east)"
    ).select(
        *named(source="node", source_block="day"),
        *named(hour="hour + make_dt_interval(0, later)"),
        *named(lat="bigint(lat) + north", lon="bigint(lon) + east"),
    )
    targets = cells.select(*_CELL_KEY, *named(target="node", target_block="day"))
    return neighbours.join(targets, _CELL_KEY).drop(*_CELL_KEY)
