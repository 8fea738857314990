"""Feed health and data quality queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skytally.analyses import monitoring
from skytally.ingest import audit, schedule
from skytally.ingest.locations import geocoded_entries
from skytally.queries import AS_OF
from skytally.sources.landing import DataFolder


def system_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six summary metrics on the volume, coverage and freshness of the readings."""
    return monitoring.system_health(DataFolder(spark, data_dir).readings())


def data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check stored and incoming data for missing values, invalid humidity and duplicate IDs."""
    data = DataFolder(spark, data_dir)
    return audit.data_quality_by_source(data.readings(), data.messages())


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion outcomes of delivered messages, per topic and partition."""
    data = DataFolder(spark, data_dir)
    return audit.ingest_reconciliation(
        data.messages(), data.readings(), data.forecasts()
    )


def latest_conditions(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each location's latest reading with the forecast in effect at that time."""
    data = DataFolder(spark, data_dir)
    return monitoring.latest_conditions(data.readings(), data.forecasts(), as_of)


def location_coverage(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Identify locations that are unresolved, have no readings or are stale."""
    data = DataFolder(spark, data_dir)
    entries = geocoded_entries(data.runs(), data.geocodes())
    return monitoring.location_coverage(data.readings(), entries, as_of)


def unpaired_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report polls that stored only a reading or only a forecast, per location."""
    data = DataFolder(spark, data_dir)
    return monitoring.unpaired_events(data.readings(), data.forecasts())


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each location's reading history."""
    return monitoring.reading_gaps(DataFolder(spark, data_dir).readings())


def active_locations_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of active locations per day and trailing week."""
    return monitoring.active_locations_estimate(DataFolder(spark, data_dir).readings())


def poll_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scheduled API calls with received responses for each run's polling rounds."""
    data = DataFolder(spark, data_dir)
    return schedule.poll_schedule(data.runs(), data.geocodes(), data.responses())
