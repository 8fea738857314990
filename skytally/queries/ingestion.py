"""Batch queries for each ingestion step, from configurations and responses to the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from skytally.ingest import constraints, locations, messages, responses
from skytally.plans import loading, merging, startup
from skytally.plans.database_sync import load_database, sync_database
from skytally.plans.summaries import DailySummary
from skytally.schemas import FORECAST, MESSAGE_ID_COLUMNS, READING
from skytally.session import materialize, scratch_folder, staged
from skytally.sources.database import configured_database
from skytally.sources.landing import DataFolder
from skytally.sources.store import WeatherStore


def read_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return configured locations with their poll intervals, and report invalid configurations."""
    runs = DataFolder(spark, data_dir).runs()
    return startup.read_configurations(runs, scratch_folder(spark, "startup"))


def resolve_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return configured locations with their coordinates, and report unresolved locations."""
    data = DataFolder(spark, data_dir)
    return startup.resolve_locations(
        data.runs(), data.geocodes(), scratch_folder(spark, "startup")
    )


def unresolved_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return configured locations that could not be geocoded, with the reason."""
    data = DataFolder(spark, data_dir)
    return locations.unresolved_locations(
        locations.geocoded_entries(data.runs(), data.geocodes())
    )


def failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return producer runs that had no locations to poll, with the reason."""
    data = DataFolder(spark, data_dir)
    entries = locations.geocoded_entries(data.runs(), data.geocodes())
    return locations.failed_runs(data.runs(), entries)


def decode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each weather response is valid, with the failure reason if not."""
    return responses.response_overview(
        _load_decoded_responses(DataFolder(spark, data_dir))
    )


def label_weather_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weather code in the responses with its label and frequency."""
    data = DataFolder(spark, data_dir)
    return responses.code_usage(_load_decoded_responses(data), data.codes())


def current_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the current reading from each valid response."""
    data = DataFolder(spark, data_dir)
    return responses.current_events(
        _load_decoded_responses(data), data.codes(), "response_id"
    )


def forecast_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the next-hour forecast from each valid response."""
    data = DataFolder(spark, data_dir)
    return responses.forecast_events(
        _load_decoded_responses(data), data.codes(), "response_id"
    )


def poll_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and failed API calls per poll."""
    return responses.poll_outcomes(_load_decoded_responses(DataFolder(spark, data_dir)))


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode valid responses as keyed JSON messages, with keys and values cast to strings."""
    data = DataFolder(spark, data_dir)
    encoded = responses.responses_to_messages(
        _load_decoded_responses(data), data.codes(), "response_id"
    )
    return encoded.selectExpr(
        "response_id",
        "topic",
        "string(msg_key) AS msg_key",
        "string(msg_value) AS msg_value",
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the successfully decoded events from deduplicated messages, before validation."""
    deduplicated_df = messages.deduplicate_messages(
        DataFolder(spark, data_dir).messages()
    )
    return messages.decoded_events(deduplicated_df, *MESSAGE_ID_COLUMNS)


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid events cast to the stored tables' column types, and quarantine the rest."""
    validated = materialize(_load_validated_messages(DataFolder(spark, data_dir)))
    merging.quarantine(_create_store(spark), validated, "backlog")
    return constraints.accepted_events(validated)


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages and return them with their rejection reasons."""
    store = _create_store(spark)
    merging.quarantine(
        store, _load_validated_messages(DataFolder(spark, data_dir)), "backlog"
    )
    return constraints.format_dead_letters(store.quarantine.rows())


def create_and_load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load historical data into new tables and return daily control totals."""
    data = DataFolder(spark, data_dir)
    store = _create_store(spark)
    loading.load_tables(store, data.readings(), data.forecasts())
    return loading.load_report(store.readings(), store.forecasts())


def upsert_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the backlog into a copy of the readings and return the inserted and updated rows."""
    data = DataFolder(spark, data_dir)
    return merging.merge_backlog(
        _create_store(spark), READING, data.messages(), data.readings()
    )


def upsert_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the backlog into a copy of the forecasts and return the inserted and updated rows."""
    data = DataFolder(spark, data_dir)
    return merging.merge_backlog(
        _create_store(spark), FORECAST, data.messages(), data.forecasts()
    )


def daily_trends_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a copy of the readings by day, upsert the backlog, and return the changed days."""
    data = DataFolder(spark, data_dir)
    store = _create_store(spark)
    loading.load_table(store, READING, data.readings())
    summary = DailySummary(store)
    summary.rebuild()
    merging.apply_messages(
        store, messages.filter_by_topic(data.messages(), READING), "backlog", [READING]
    )
    return summary.refresh("backlog")


def database_table_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load historical data into a database, upsert the backlog, and return daily control totals.

    See `skytally.sources.database.configured_database` for how the database is selected.
    """
    data = DataFolder(spark, data_dir)
    with configured_database(spark) as database, staged(
        _load_validated_messages(data)
    ) as validated:
        load_database(database, data.readings(), data.forecasts())
        sync_database(database, validated)
        return materialize(
            loading.load_report(database.readings(), database.forecasts())
        )


def _load_decoded_responses(data: DataFolder) -> DataFrame:
    return responses.decode_responses(data.responses())


def _load_validated_messages(data: DataFolder) -> DataFrame:
    return constraints.validate_messages(messages.deduplicate_messages(data.messages()))


def _create_store(spark: SparkSession) -> WeatherStore:
    return WeatherStore(spark, scratch_folder(spark, "store"))
