"""Built-in lookup tables for deployments that do not provide their own."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.schemas import STATE_REGIONS_SCHEMA, WEATHER_CODES_SCHEMA
from skytally.session import create_local_df

# Labels for the WMO weather interpretation codes used in the stored tables.
CONDITION_LABELS = {
    0: "Clear",
    1: "Mainly clear",
    2: "Partly cloudy",
    3: "Overcast",
    45: "Foggy",
    48: "Rime fog",
    51: "Light drizzle",
    53: "Moderate drizzle",
    55: "Dense drizzle",
    61: "Light rain",
    63: "Moderate rain",
    65: "Heavy rain",
    71: "Light snow",
    73: "Moderate snow",
    75: "Heavy snow",
    77: "Snow grains",
    80: "Light rain showers",
    81: "Moderate rain showers",
    82: "Violent rain showers",
    85: "Light snow showers",
    86: "Heavy snow showers",
    95: "Thunderstorm",
    96: "Thunderstorm with slight hail",
    99: "Thunderstorm with heavy hail",
}

# States in the five reporting regions. These are not the census regions, and DC is unassigned.
REGION_STATES = {
    "Northeast": "CT MA ME NH NJ NY PA RI VT",
    "Midwest": "IA IL IN KS MI MN MO ND NE OH SD WI",
    "South": "AL AR DE FL GA KY LA MD MS NC SC TN VA WV",
    "Southwest": "AZ CO ID MT NM NV OK TX UT WY",
    "West": "AK CA HI OR WA",
}


def weather_codes(spark: SparkSession) -> DataFrame:
    """Return the built-in lookup table of weather code labels, with a broadcast hint."""
    return F.broadcast(
        create_local_df(spark, CONDITION_LABELS.items(), WEATHER_CODES_SCHEMA)
    )


def state_regions(spark: SparkSession) -> DataFrame:
    """Return the built-in lookup table of each state's reporting region, with a broadcast hint."""
    rows = [
        (state, region)
        for region, states in REGION_STATES.items()
        for state in states.split()
    ]
    return F.broadcast(create_local_df(spark, rows, STATE_REGIONS_SCHEMA))
