"""A single streaming job that stores messages and incrementally maintains four derived outputs."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from skytally.functions import named
from skytally.ingest.constraints import validate_messages
from skytally.ingest.messages import deduplicate_messages
from skytally.operators.upsert import ArrivalOrder
from skytally.plans.merging import apply_validated
from skytally.schemas import READING
from skytally.session import run_concurrently, staged
from skytally.sources.keyed_table import KeyedTable
from skytally.sources.store import WeatherStore
from skytally.streaming.alerts import ALERTS_SCHEMA, extract_alerts
from skytally.streaming.job import TableJob
from skytally.streaming.rain_spells import RainSpells
from skytally.streaming.rapid_changes import RapidChanges
from skytally.streaming.regional_windows import RegionalWindows

# SQL expressions for each output's overview: (timestamp, reading count, primary metric).
_OVERVIEW_COLUMNS = {
    "alerts": ("recorded_at", "NULL", "NULL"),
    "rain_spells": ("started_at", "readings", "total_precip"),
    "rapid_changes": ("day", "rises + falls", "fastest_rate"),
    "regional_windows": ("window_start", "readings", "avg_temp"),
}


class LiveTracking(TableJob):
    """Merges messages, writes alerts, and updates rain spells, rapid changes and regional windows.

    The last three cover all stored readings, including history, and reflect corrections, which can
    split a spell or delete a row. Alerts are never retracted. The job must be the store's only
    writer because it only propagates changes from its own merges.

    Args:
        store: The target store.
        folder: The root folder for the four outputs.
        regions: The state-to-region lookup table.
        checkpoint_path: The checkpoint location. Defaults to a subfolder of `folder`.
        order: How to determine the arrival order of messages.
    """

    def __init__(
        self,
        store: WeatherStore,
        folder: str,
        regions: DataFrame,
        checkpoint_path: str | None = None,
        order: ArrivalOrder = ArrivalOrder.BROKER,
    ):
        super().__init__(checkpoint_path or f"{folder}/progress")
        spark = store.spark
        self.store = store
        self._order = order
        self._readings = store.table(READING)
        self._alerts = KeyedTable(
            spark,
            f"{folder}/alerts",
            ALERTS_SCHEMA,
            ALERTS_SCHEMA.names,
            "date(recorded_at)",
        )
        self._followers = {
            "rain_spells": RainSpells(spark, folder),
            "rapid_changes": RapidChanges(spark, folder),
            "regional_windows": RegionalWindows(spark, folder, regions),
        }

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Backfill uninitialized outputs from stored readings, then build the stream writer."""
        readings = self._readings
        uninitialized_jobs = [
            job for job in self._followers.values() if not job.table.is_created()
        ]
        run_concurrently(
            self.store.spark,
            [
                partial(job.start_from, readings, "history")
                for job in uninitialized_jobs
            ],
        )
        return super().writer(stream)

    def apply(self, batch: DataFrame, label: str) -> None:
        """Merge one batch of messages and update all outputs."""
        spark, readings = self.store.spark, self._readings
        with staged(validate_messages(deduplicate_messages(batch))) as validated:

            def write_alerts() -> None:
                self._alerts.commit(
                    label, self._alerts.unseen(extract_alerts(validated))
                )

            merge_events = partial(
                apply_validated, self.store, validated, label, order=self._order
            )
            run_concurrently(spark, [write_alerts, merge_events])
        changes = readings.changes(label)
        run_concurrently(
            spark,
            [
                partial(job.follow, readings, changes, label)
                for job in self._followers.values()
            ],
        )

    def outputs(self) -> dict[str, DataFrame]:
        """Return the four current outputs, keyed by name."""
        incremental_results = {
            name: job.result() for name, job in self._followers.items()
        }
        return {"alerts": self._alerts.rows(), **incremental_results}

    def overview(self) -> DataFrame:
        """Return the row count, reading count and primary metric sum per `output` and `day`."""

        def aggregate_by_day(name: str, df: DataFrame) -> DataFrame:
            timestamp_col, count_expr, metric_expr = _OVERVIEW_COLUMNS[name]
            return df.groupBy(
                *named(output=f"'{name}'", day=f"date({timestamp_col})")
            ).agg(
                *named(
                    row_count="count(*)",
                    readings=f"sum(bigint({count_expr}))",
                    value_sum=f"double(sum(CAST({metric_expr} AS DECIMAL(28, 3))))",
                )
            )

        daily_summaries = [
            aggregate_by_day(name, df) for name, df in self.outputs().items()
        ]
        return reduce(lambda acc, df: acc.unionByName(df), daily_summaries)
