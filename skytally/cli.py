"""The command line: one command per job."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from skytally import lookups
from skytally.ingest.locations import poll_intervals
from skytally.operators.upsert import ArrivalOrder
from skytally.plans.analysis_suite import run_analysis_suite
from skytally.plans.analytics_export import run_analytics_export
from skytally.plans.chart_report import run_chart_report
from skytally.plans.database_sync import load_database
from skytally.plans.end_to_end import run_end_to_end
from skytally.plans.inputs import REPORTED_ANALYSES, ReportInputs
from skytally.plans.loading import load_tables
from skytally.plans.merging import merge_backlog
from skytally.plans.startup import PolledLocations
from skytally.queries.catalog import get_all_queries
from skytally.schemas import DEFAULT_POLL_MINUTES, EVENT_KINDS, READING
from skytally.session import start_session
from skytally.sources.database import JDBC_URL_CONFIG_KEY, Database
from skytally.sources.exports import export
from skytally.sources.landing import DataFolder, run_from_config
from skytally.sources.store import WeatherStore
from skytally.sources.topics import FolderTopics, KafkaTopics, Topics
from skytally.streaming.alerts import ExtremeAlerts
from skytally.streaming.consumer import Consumer, DatabaseConsumer
from skytally.streaming.forecast_scores import ForecastScores
from skytally.streaming.hourly_trends import HourlyTrends
from skytally.streaming.job import DEFAULT_TRIGGER_INTERVAL, StreamJob
from skytally.streaming.live_tracking import LiveTracking
from skytally.streaming.producer import Producer
from skytally.streaming.rain_spells import RainSpells
from skytally.streaming.rapid_changes import RapidChanges
from skytally.streaming.reading_history import ReadingHistory
from skytally.streaming.regional_windows import RegionalWindows

_MESSAGE_JOBS = {
    "alerts": ExtremeAlerts,
    "hourly": HourlyTrends,
    "accuracy": ForecastScores,
}
_READING_JOBS = {
    "changes": RapidChanges,
    "rain": RainSpells,
    "regions": RegionalWindows,
}

_OPTIONS = {
    "--data": {"metavar": "DIR", "help": "folder of input tables"},
    "--data-format": {"choices": ["parquet", "json"], "default": "parquet"},
    "--config": {
        "metavar": "FILE",
        "help": "a JSON list of towns, in place of producer_runs",
    },
    "--run-id": {"type": int, "default": 1, "help": "the run that --config belongs to"},
    "--store": {"metavar": "DIR", "help": "folder of the stored tables"},
    "--database": {
        "action": "store_true",
        "help": f"use the database in {JDBC_URL_CONFIG_KEY}",
    },
    "--topics": {"metavar": "DIR", "help": "folder that holds the topics"},
    "--kafka": {"metavar": "SERVERS", "help": "bootstrap servers that hold the topics"},
    "--folder": {
        "metavar": "DIR",
        "help": "where the job keeps its progress and its tables",
    },
    "--output": {"metavar": "DIR", "help": "where results are written"},
    "--city": {"help": "the town that the time-series chart shows"},
    "--state": {"help": "that town's state, which the chart of conditions shows"},
    "--only": {"nargs": "+", "metavar": "NAME", "help": "run only these analyses"},
    "--format": {"choices": ["parquet", "json", "csv"], "default": "parquet"},
    "--as-of": {"type": datetime.fromisoformat, "help": "the time to look back from"},
    "--once": {"action": "store_true", "help": "stop after what has arrived so far"},
    "--batch-bytes": {
        "type": int,
        "metavar": "N",
        "help": "the most of --data in one batch",
    },
    "--every": {
        "type": float,
        "metavar": "MINUTES",
        "help": "time between batches (default: the poll interval for produce, else seconds)",
    },
}


def load(spark: SparkSession, args: Namespace) -> None:
    """Create the stored tables and load their history."""
    data = _open_data_folder(spark, args)
    if args.database:
        load_database(_database(spark), data.readings(), data.forecasts())
    else:
        load_tables(WeatherStore(spark, args.store), data.readings(), data.forecasts())


def produce(spark: SparkSession, args: Namespace) -> None:
    """Publish arriving weather responses as messages."""
    data = _open_data_folder(spark, args)
    runs = (
        partial(run_from_config, spark, args.config, args.run_id)
        if args.config
        else data.runs
    )
    geocodes = data.stream("geocode_responses")
    locations = PolledLocations(runs, data.geocodes, args.folder, geocodes)
    producer = Producer(
        spark, args.folder, _topics(spark, args), data.codes(), locations
    )
    minutes = DEFAULT_POLL_MINUTES
    if args.config:
        minutes = poll_intervals(runs()).first().interval_minutes
    responses = data.stream("weather_responses", args.batch_bytes)
    _run_streaming_job(producer, responses, args, usually=timedelta(minutes=minutes))


def consume(spark: SparkSession, args: Namespace) -> None:
    """Merge arriving messages into the stored tables."""
    messages, order = _read_message_stream(spark, args)
    if args.database:
        _run_streaming_job(
            DatabaseConsumer(_database(spark), args.store, order), messages, args
        )
    else:
        _run_streaming_job(
            Consumer(WeatherStore(spark, args.store), order=order), messages, args
        )


def live(spark: SparkSession, args: Namespace) -> None:
    """Merge arriving messages, and keep alerts, spells, changes and regions in step with them."""
    messages, order = _read_message_stream(spark, args)
    store = WeatherStore(spark, args.store)
    _run_streaming_job(
        LiveTracking(store, args.folder, _regions(spark, args), order=order),
        messages,
        args,
    )


def history(spark: SparkSession, args: Namespace) -> None:
    """Keep every version of each reading, starting from those in --store or --data."""
    job = ReadingHistory(spark, args.folder)
    if args.store or args.data:
        source = (
            _open_existing_store(spark, args.store)
            if args.store
            else _open_data_folder(spark, args)
        )
        job.start_from(source.readings())
    _run_streaming_job(job, _read_message_stream(spark, args)[0], args)


def watch(spark: SparkSession, args: Namespace) -> None:
    """Keep alerts, hourly trends or forecast scores up to date from messages."""
    messages, order = _read_message_stream(spark, args)
    job = _MESSAGE_JOBS[args.job]
    merging = {} if job is ExtremeAlerts else {"order": order}
    _run_streaming_job(job(spark, args.folder, **merging), messages, args)


def track(spark: SparkSession, args: Namespace) -> None:
    """Keep rapid changes, rain spells or regional windows up to date from landed readings."""
    data = _open_data_folder(spark, args)
    job = _READING_JOBS[args.job]
    lookup = {"regions": data.regions()} if job is RegionalWindows else {}
    _run_streaming_job(
        job(spark, args.folder, **lookup),
        data.stream(READING.table, args.batch_bytes),
        args,
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Take landed responses through to stored tables and forecast accuracy."""
    data = _open_data_folder(spark, args)
    responses = data.stream("weather_responses", args.batch_bytes)
    accuracy = run_end_to_end(
        responses, data.codes(), args.folder, args.as_of or datetime.now()
    )
    export(accuracy, args.folder, "forecast_accuracy")


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a large backlog of messages into the stored tables in one go."""
    store = WeatherStore(spark, args.store)
    for kind in EVENT_KINDS:
        merge_backlog(store, kind, _open_data_folder(spark, args).messages())


def compact(spark: SparkSession, args: Namespace) -> None:
    """Fold the stored tables' changes into snapshots, and print the folders this frees."""
    store = _open_existing_store(spark, args.store)
    for table in (*map(store.table, EVENT_KINDS), store.quarantine):
        table.compact()
        for folder in table.superseded_folders():
            print(folder)


def suite(spark: SparkSession, args: Namespace) -> None:
    """Store the results of the 21 standing analyses."""
    _show(
        run_analysis_suite(
            _load_report_inputs(spark, args, args.only), args.output, args.only
        )
    )


def analytics(spark: SparkSession, args: Namespace) -> int:
    """Export seven analyses as JSON and the hourly trends as CSV."""
    outcomes = run_analytics_export(_load_report_inputs(spark, args), args.output)
    _show(outcomes)
    return 0 if outcomes.filter("status = 'failed'").isEmpty() else 1


def report(spark: SparkSession, args: Namespace) -> None:
    """Write the CSV extracts, the chart data and the summary."""
    _show(
        run_chart_report(
            _load_report_inputs(spark, args), args.output, args.city, args.state
        )
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one query on a folder of input tables, and write it or show its first rows."""
    function = get_all_queries()[args.name]
    timed = args.as_of and "as_of" in signature(function).parameters
    result = function(spark, args.data, **({"as_of": args.as_of} if timed else {}))
    if args.output:
        export(result, args.output, args.name, args.format)
    else:
        _show(result)


def build_parser() -> ArgumentParser:
    """The parser of all commands."""
    parser = ArgumentParser(
        prog="skytally", description="Weather ingestion and analytics."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(run: Callable, required: str, optional: str = "") -> ArgumentParser:
        """Of required options that are joined by `|`, exactly one must be given."""
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for choice in required.split():
            group = command.add_mutually_exclusive_group(required=True)
            for option in choice.split("|"):
                group.add_argument(option, **_OPTIONS[option])
        for option in optional.split():
            command.add_argument(option, **_OPTIONS[option])
        return command

    tables = "--data|--store|--database"
    messages = "--data|--topics|--kafka"
    streaming = "--data-format --once --every --batch-bytes"
    reporting = "--data-format --as-of"
    add(load, "--data --store|--database", "--data-format")
    add(produce, "--data --topics|--kafka --folder", f"{streaming} --config --run-id")
    add(consume, f"{messages} --store", f"{streaming} --database")
    add(live, f"{messages} --store --folder", streaming)
    add(history, "--data|--kafka --folder", f"{streaming} --store")
    add(watch, f"{messages} --folder", streaming).add_argument(
        "job", choices=_MESSAGE_JOBS
    )
    add(track, "--data --folder", streaming).add_argument("job", choices=_READING_JOBS)
    add(backfill, "--data --folder", f"{reporting} --batch-bytes")
    add(merge, "--data --store", "--data-format")
    add(compact, "--store")
    add(suite, f"{tables} --output", f"{reporting} --only")
    add(analytics, f"{tables} --output", reporting)
    add(report, f"{tables} --output --city --state", reporting)
    add(query, "--data", "--as-of --output --format").add_argument(
        "name", choices=get_all_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skytally").setLevel(logging.INFO)
    return args.run(SparkSession.getActiveSession() or start_session(), args) or 0


def _open_data_folder(spark: SparkSession, args: Namespace) -> DataFolder:
    return DataFolder(spark, args.data, args.data_format)


def _open_existing_store(spark: SparkSession, path: str) -> WeatherStore:
    store = WeatherStore(spark, path)
    if not store.table(READING).is_created():
        raise SystemExit(
            f"There are no stored tables in {path}; run load or consume first."
        )
    return store


def _database(spark: SparkSession) -> Database:
    return Database(spark, spark.conf.get(JDBC_URL_CONFIG_KEY))


def _topics(spark: SparkSession, args: Namespace) -> Topics:
    return (
        KafkaTopics(spark, args.kafka)
        if args.kafka
        else FolderTopics(spark, args.topics)
    )


def _read_message_stream(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, ArrivalOrder]:
    """A stream of messages, and their order of arrival."""
    if args.data:
        return (
            _open_data_folder(spark, args).stream("topic_messages", args.batch_bytes),
            ArrivalOrder.BROKER,
        )
    topics = _topics(spark, args)
    return topics.subscribe(), topics.arrival_order


def _regions(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        _open_data_folder(spark, args).regions()
        if args.data
        else lookups.state_regions(spark)
    )


def _load_report_inputs(
    spark: SparkSession,
    args: Namespace,
    analyses: Sequence[str] | None = REPORTED_ANALYSES,
) -> ReportInputs:
    """One state of the stored tables, with at least the rows that the analyses need."""
    as_of = args.as_of or datetime.now()
    if args.database:
        return ReportInputs.from_database(_database(spark), as_of, analyses)
    source = (
        _open_data_folder(spark, args)
        if args.data
        else _open_existing_store(spark, args.store)
    )
    return ReportInputs(
        source.readings(), source.forecasts(), _regions(spark, args), as_of
    )


def _run_streaming_job(
    job: StreamJob,
    stream: DataFrame,
    args: Namespace,
    usually: timedelta = DEFAULT_TRIGGER_INTERVAL,
) -> None:
    if args.once:
        job.catch_up(stream)
    else:
        every = usually if args.every is None else timedelta(minutes=args.every)
        job.start(stream, every).awaitTermination()


def _show(rows: DataFrame) -> None:
    rows.show(50, truncate=False)
