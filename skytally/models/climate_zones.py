"""Climate zones clustered from the readings, as an alternative to the fixed regions."""

from datetime import datetime

from pyspark.sql import DataFrame

from skytally.functions import named
from skytally.functions.exact import mean
from skytally.operators.kmeans import kmeans
from skytally.operators.lookback import filter_recent
from skytally.schemas import LOCATION_KEY
from skytally.session import materialize

_FEATURE_AGGS = {
    "avg_temp": mean("temperature_f"),
    "avg_humidity": mean("humidity"),
    "avg_wind_speed": mean("wind_speed_mph"),
}


def climate_clusters(
    readings_df: DataFrame,
    as_of: datetime,
    days: int = 30,
    num_clusters: int = 5,
    min_readings: int = 20,
) -> DataFrame:
    """Cluster locations by mean temperature, humidity and wind speed using k-means.

    Features are standardised across locations so that they have equal weight. `distance` is the
    distance from a location to the centroid of its `cluster`, in standardised units.
    """
    features_df = materialize(
        filter_recent(readings_df, as_of, days=days)
        .groupBy(*LOCATION_KEY)
        .agg(*named(**_FEATURE_AGGS, readings="count(*)"))
        .filter(f"readings >= {min_readings:d}")
    )
    feature_stats = features_df.selectExpr(
        *[
            f"struct(avg({name}), stddev_pop({name}), min({name}) < max({name}))"
            for name in _FEATURE_AGGS
        ]
    ).first()
    z_score_exprs = {
        f"standard_{name}": (
            f"({name} - {avg!r}D) / {stddev!r}D" if has_variance else "0D"
        )
        for name, (avg, stddev, has_variance) in zip(_FEATURE_AGGS, feature_stats)
    }
    scaled_df = features_df.select(
        *LOCATION_KEY, *_FEATURE_AGGS, *named(**z_score_exprs)
    )
    return kmeans(
        scaled_df, list(z_score_exprs), ["avg_temp", *LOCATION_KEY], num_clusters
    ).drop(*z_score_exprs)
