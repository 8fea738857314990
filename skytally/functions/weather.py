"""Weather constants and SQL expressions shared across analyses."""

LOCATION_LABEL = "concat(city, ', ', state)"

EXTREME_COLD = "Extreme Cold"

# Extreme weather types in order of precedence, as (label, measure, threshold condition).
EXTREME_THRESHOLDS = (
    ("Extreme Heat", "temperature_f", "> 100"),
    (EXTREME_COLD, "temperature_f", "< 0"),
    ("High Winds", "wind_speed_mph", "> 40"),
    ("Heavy Rain", "precipitation_inch", "> 1"),
)


def is_extreme() -> str:
    """Build a predicate for any threshold breach that can be pushed down to the Parquet scan."""
    return " OR ".join(
        f"{measure} {condition}" for _, measure, condition in EXTREME_THRESHOLDS
    )


def extreme_type() -> str:
    """Build SQL for the label of the first threshold a reading breaches, or null if none."""
    cases = " ".join(
        f"WHEN {measure} {condition} THEN '{label}'"
        for label, measure, condition in EXTREME_THRESHOLDS
    )
    return f"CASE {cases} END"


def extreme_value() -> str:
    """Build SQL for the measured value that triggered a reading's `extreme_type`."""
    cases = " ".join(
        f"WHEN {measure} {condition} THEN {measure}"
        for _, measure, condition in EXTREME_THRESHOLDS
    )
    return f"CASE {cases} END"
