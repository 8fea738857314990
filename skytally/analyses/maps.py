"""Spatial interpolation of temperatures from polled locations onto a regular grid."""

from math import degrees, sin

from pyspark.sql import DataFrame

from skytally.functions import named
from skytally.functions.exact import ratio
from skytally.functions.sphere import EARTH_RADIUS_KM, great_circle_km
from skytally.operators.pairing import aggregate_hourly_temperatures
from skytally.schemas import LOCATION_KEY

_GRID_LINES_PER_DEGREE = 2
_NUM_MERIDIANS = 360 * _GRID_LINES_PER_DEGREE
_MAX_PARALLEL_INDEX = 90 * _GRID_LINES_PER_DEGREE - 1


def temperature_map(
    readings: DataFrame, coordinates: DataFrame, radius_km: int = 100
) -> DataFrame:
    """Interpolate a temperature per clock hour and half-degree grid point from nearby locations.

    Hourly means are weighted by inverse squared distance, with distance clamped to at least 1 km.
    Each location's few nearby grid points are enumerated once, which avoids a distance join.

    Args:
        readings: The stored readings.
        coordinates: `lat` and `lon` per location. Locations with missing or out-of-range
            coordinates are excluded.
        radius_km: Maximum distance at which a location contributes to a grid point.
    """
    points_by_location = (
        _grid_points_within_radius(
            coordinates.filter("abs(lat) <= 90 AND abs(lon) <= 180"), radius_km
        )
        .groupBy(*LOCATION_KEY)
        .agg(*named(points="collect_list(struct(parallel, meridian, km))"))
    )
    return (
        aggregate_hourly_temperatures(readings)
        .join(points_by_location, list(LOCATION_KEY))
        .selectExpr("hour", f"{ratio('total', 'readings')} AS temp", "inline(points)")
        .groupBy("hour", "parallel", "meridian")
        .agg(
            *named(
                locations="count(*)",
                nearest_km="min(km)",
                estimated_temp="sum(temp / (km * km)) / sum(1 / (km * km))",
            )
        )
        .selectExpr(
            "hour",
            f"CAST(parallel / {_GRID_LINES_PER_DEGREE} AS DECIMAL(4, 1)) AS lat",
            f"CAST(meridian / {_GRID_LINES_PER_DEGREE} AS DECIMAL(4, 1)) AS lon",
            "* EXCEPT (hour, parallel, meridian)",
        )
    )


def _grid_points_within_radius(coordinates: DataFrame, radius_km: int) -> DataFrame:
    """Return the indices (`parallel`, `meridian`) and distance (`km`) of grid points in range."""
    angular_radius = radius_km / EARTH_RADIUS_KM
    lines_per_degree = _GRID_LINES_PER_DEGREE
    parallels = f"""sequence(
        greatest(floor((lat - {degrees(angular_radius)!r}D) * {lines_per_degree}), -{_MAX_PARALLEL_INDEX}),
        least(ceil((lat + {degrees(angular_radius)!r}D) * {lines_per_degree}), {_MAX_PARALLEL_INDEX}))"""
    # A search circle that contains a pole spans all longitudes.
    half_width = f"""IF(cos(radians(lat)) > {sin(angular_radius)!r}D,
                        degrees(asin({sin(angular_radius)!r}D / cos(radians(lat)))), 180)"""
    west = f"floor((lon - half_width) * {lines_per_degree})"
    east = f"ceil((lon + half_width) * {lines_per_degree})"
    meridians = f"sequence({west}, least({east}, {west} + {_NUM_MERIDIANS - 1}))"
    wrapped_meridian = f"pmod(meridian + {_NUM_MERIDIANS // 2}, {_NUM_MERIDIANS}) - {_NUM_MERIDIANS // 2}"
    distance = great_circle_km(
        "lat",
        "lon",
        f"(parallel / {lines_per_degree})",
        f"(meridian / {lines_per_degree})",
    )
    return (
        coordinates.selectExpr(
            "*", f"{half_width} AS half_width", f"explode({parallels}) AS parallel"
        )
        .selectExpr("*", f"explode({meridians}) AS meridian")
        .select(
            *LOCATION_KEY,
            "parallel",
            *named(meridian=wrapped_meridian, km=f"greatest({distance}, 1)"),
        )
        .filter(f"km <= {radius_km:d}")
    )
