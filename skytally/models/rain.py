"""Predict the probability of precipitation in the next hour from similar historical hours."""

from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions import named
from skytally.functions.clock import hour_start, time_literal
from skytally.functions.exact import mean
from skytally.schemas import LOCATION_KEY
from skytally.session import materialize

# Feature sets, from coarsest to finest. There are at most 1,080 feature combinations.
_BACKOFF_LEVELS = (
    ["wet_now"],
    ["wet_now", "wet_at_end", "sky"],
    ["wet_now", "wet_at_end", "sky", "humidity_band", "hour_before", "pressure_trend"],
)

# Each level uses the coarser estimate as its prior, weighted as this many examples.
_PRIOR_WEIGHT = 50


@dataclass(frozen=True)
class RainModel:
    """Next-hour rain frequency per feature combination, smoothed towards coarser feature sets.

    Attributes:
        counts: `examples` and `wet_examples` per feature combination.
    """

    counts: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> Self:
        """Fit the model on the `hourly_examples` rows with a non-null `wet_next` label."""
        counts = (
            examples.filter("wet_next IS NOT NULL")
            .groupBy(*_BACKOFF_LEVELS[-1])
            .agg(*named(examples="count(*)", wet_examples="count_if(wet_next)"))
        )
        return cls(materialize(counts))

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add the predicted `probability` and a `baseline` that uses only `wet_now`."""
        estimates = []
        df = examples
        for level, features in enumerate(_BACKOFF_LEVELS):
            total_col = f"seen_{level}"
            wet_col = f"wet_{level}"
            counts = self.counts.groupBy(*features).agg(
                *named(**{total_col: "sum(examples)", wet_col: "sum(wet_examples)"})
            )
            df = df.join(F.broadcast(counts), features, "left")
            prior, weight = (estimates[-1], _PRIOR_WEIGHT) if estimates else ("0D", 0)
            estimates.append(
                f"nvl(({wet_col} + {weight} * {prior}) / ({total_col} + {weight}), {prior})"
            )
        return df.select(
            *examples.columns, *named(probability=estimates[-1], baseline=estimates[0])
        )


def hourly_examples(readings: DataFrame) -> DataFrame:
    """Build the features and the `wet_next` label for each location and hour with readings.

    `wet_next` is null if the next hour has no readings. Features use no data from after the end of
    the hour. `sky` is the worst weather code, with all codes beyond overcast in one category.
    """
    window = "OVER (PARTITION BY city, state ORDER BY hour)"
    last_wet_at = "max(IF(precipitation_inch > 0, recorded_at, NULL))"

    def adjacent_hour_sql(function: str, column: str) -> str:
        is_adjacent = f"abs({function}(hour) {window} - hour) = INTERVAL 1 HOUR"
        return f"IF({is_adjacent}, {function}({column}) {window}, NULL)"

    return (
        readings.groupBy(*LOCATION_KEY, *named(hour=hour_start("recorded_at")))
        .agg(
            *named(
                wet_now=f"{last_wet_at} IS NOT NULL",
                wet_at_end=f"{last_wet_at} <=> max(recorded_at)",
                sky="greatest(0, least(4, max(weather_code)))",
                humidity_band="width_bucket(avg(humidity), 60, 100, 4)",
                pressure=mean("pressure_hpa"),
            )
        )
        .select(
            "*",
            *named(
                hour_before=f"nvl(int({adjacent_hour_sql('lag', 'wet_now')}), -1)",
                pressure_trend=f"nvl(int(sign(rint(pressure - {adjacent_hour_sql('lag', 'pressure')}))), 0)",
                wet_next=adjacent_hour_sql("lead", "wet_now"),
            ),
        )
    )


def rain_next_hour(readings: DataFrame, split_time: datetime) -> DataFrame:
    """Train on examples whose labels are known by `split_time` and predict from then on."""
    examples = materialize(hourly_examples(readings))
    model = RainModel.fit(
        examples.filter(f"hour + INTERVAL 2 HOURS <= {time_literal(split_time)}")
    )
    return model.predict(examples.filter(f"hour >= {time_literal(split_time)}")).select(
        *LOCATION_KEY, "hour", "wet_now", "wet_next", "probability", "baseline"
    )


def prediction_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the held-out mean squared error of the model and the baseline."""
    return predictions.select(
        *named(
            examples="count(wet_next)",
            baseline_mse="avg(pow(baseline - int(wet_next), 2))",
            model_mse="avg(pow(probability - int(wet_next), 2))",
        )
    )
