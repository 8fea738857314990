"""Great-circle distance expressions."""

EARTH_RADIUS_KM = 6371


def great_circle_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Compute the haversine distance in km between two points given in degrees."""
    delta_lat = f"radians({lat1} - {lat2})"
    delta_lon = f"radians({lon1} - {lon2})"
    haversine = f"""pow(sin({delta_lat} / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin({delta_lon} / 2), 2)"""
    return f"(2 * {EARTH_RADIUS_KM} * asin(sqrt(greatest(0, least(1, {haversine})))))"
