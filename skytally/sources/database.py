"""JDBC access to the readings and forecasts tables in a relational database.

Statements use standard SQL, including `MERGE`, which PostgreSQL supports from version 15.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from datetime import date
from tempfile import TemporaryDirectory

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from skytally.operators.upsert import (
    ARRIVAL_DIGITS,
    ARRIVALS_SCHEMA,
    arrival_sort_key_sql,
)
from skytally.schemas import (
    FORECAST,
    READING,
    TEXT,
    TEXT_LIMITS,
    TIME,
    EventKind,
    outside_name,
)
from skytally.session import is_local, staged

JDBC_URL_CONFIG_KEY = "spark.skytally.jdbc.url"

_STAGING_ATTEMPTS = 3
_ARRIVAL_COLUMNS = [
    f""""{name}" VARCHAR({ARRIVAL_DIGITS}) DEFAULT '0' NOT NULL"""
    for name in ARRIVALS_SCHEMA.names
]

# A temporary database needs neither a log file in the working directory nor crash durability.
_DERBY_SETTINGS = {
    "derby.stream.error.method": "java.io.Writer.nullWriter",
    "derby.system.durability": "test",
    "derby.storage.pageSize": "32768",
    "derby.storage.pageCacheSize": "4000",
}


@dataclass(frozen=True)
class Database:
    """JDBC client for bulk reads and upserts against a single database.

    Attributes:
        spark: The Spark session.
        url: The JDBC URL.
        properties: Connection properties, such as `user` and `password`.
        connections: Maximum number of concurrent connections per read or write.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def create_table(self, kind: EventKind) -> None:
        """Create a table with its constraints and indexes if it does not exist."""
        if self._has_table(kind.table):
            return
        column_defs = [
            *(f"{self._definition(column)} NOT NULL" for column in kind.fields),
            self._definition(kind.schema["created_at"]),
            *_ARRIVAL_COLUMNS,
            'CHECK ("humidity" BETWEEN 0 AND 100)',
        ]
        key_columns = ", ".join(map(_quote_identifier, kind.key))
        # Derby ignores trailing spaces, so a unique index would reject keys differing only in them.
        index_type = "INDEX" if self._is_derby else "UNIQUE INDEX"
        self._execute(
            f"CREATE TABLE {kind.table} ({', '.join(column_defs)})",
            f"CREATE {index_type} {kind.table}_key ON {kind.table} ({key_columns})",
            f'CREATE INDEX {kind.table}_time ON {kind.table} ("recorded_at")',
        )

    def merge(self, kind: EventKind, df: DataFrame, *, update: bool = True) -> None:
        """Upsert `df` into the target table, or only insert new keys if `update` is false.

        `df` must be validated and deduplicated by key. It is written to a staging table in
        parallel, then applied atomically with a single `MERGE` statement.

        As in `upsert`, each stored row tracks its first and last arrival, so batches can be merged
        in any order. Rows without arrival columns are treated as older than any message.
        """
        join_conditions = [
            f"t.{_quote_identifier(name)} = s.{_quote_identifier(name)}"
            for name in kind.key
        ]
        # Also compare lengths, because some databases ignore trailing spaces.
        join_conditions += [
            f"LENGTH(t.{_quote_identifier(name)}) = LENGTH(s.{_quote_identifier(name)})"
            for name in kind.key
            if name in TEXT_LIMITS
        ]
        first_arrival, last_arrival = ARRIVALS_SCHEMA.names
        assignments = f"{_conditional_assignments_sql('<', first_arrival, kind.fixed)}, {_conditional_assignments_sql('>=', last_arrival, kind.replaced)}"
        columns = [*kind.schema.names, first_arrival, last_arrival]
        quoted_columns = [_quote_identifier(name) for name in columns]
        arrival_exprs = [
            arrival_sort_key_sql(c) if c in df.columns else "'0'"
            for c in (first_arrival, last_arrival)
        ]
        source_df = df.selectExpr(*kind.schema.names, *arrival_exprs).toDF(
            *map(outside_name, columns)
        )
        with self._staging_table(kind) as staging_table:
            self._fill(staging_table, source_df)
            self._execute(
                f"""MERGE INTO {kind.table} t USING {staging_table} s ON {' AND '.join(join_conditions)}
                {f'WHEN MATCHED THEN UPDATE SET {assignments}' if update else ''}
                WHEN NOT MATCHED THEN INSERT ({', '.join(quoted_columns)})
                VALUES ({', '.join(f's.{name}' for name in quoted_columns)})"""
            )

    def read(self, kind: EventKind, since: date = date.min) -> DataFrame:
        """Read rows recorded on or after `since` in parallel, in roughly balanced partitions."""
        date_filter = _recorded_since_predicate(since)
        daily_counts_df = self._query(f"""SELECT d, COUNT(*) AS n
            FROM (SELECT CAST("recorded_at" AS DATE) AS d FROM {kind.table} WHERE {date_filter}) days
            GROUP BY d""")
        predicates = _build_partition_predicates(
            sorted(daily_counts_df.collect()), self.connections, since
        )
        df = self.spark.read.jdbc(
            self.url, kind.table, predicates=predicates, properties=self._options
        )
        return df.selectExpr(
            *[f"`{outside_name(name)}` AS {name}" for name in kind.schema.names]
        )

    def readings(self) -> DataFrame:
        """Return the stored readings."""
        return self.read(READING)

    def forecasts(self) -> DataFrame:
        """Return the stored next-hour forecasts."""
        return self.read(FORECAST)

    @property
    def _options(self) -> dict[str, str]:
        defaults = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            "batchsize": "10000",
        }
        return {**defaults, "numPartitions": str(self.connections), **self.properties}

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _definition(self, column: StructField) -> str:
        if column.dataType == TEXT:
            # Derby measures length in UTF-16 code units, and one character can take two.
            sql_type = (
                f"VARCHAR({TEXT_LIMITS[column.name] * (2 if self._is_derby else 1)})"
            )
        else:
            sql_type = (
                "TIMESTAMP"
                if column.dataType == TIME
                else column.dataType.simpleString()
            )
        return f"{_quote_identifier(column.name)} {sql_type}"

    @contextmanager
    def _staging_table(self, kind: EventKind) -> Iterator[str]:
        """Create a staging table without constraints, yield its name and drop it on exit."""
        name = f"{kind.table}_{uuid.uuid4().hex}"
        column_defs = [*map(self._definition, kind.schema), *_ARRIVAL_COLUMNS]
        self._execute(f"CREATE TABLE {name} ({', '.join(column_defs)})")
        try:
            yield name
        finally:
            self._execute(f"DROP TABLE {name}")

    def _fill(self, staging_table: str, df: DataFrame) -> None:
        """Load `df` into the staging table, clearing it and retrying on a row count mismatch.

        If an executor is lost just after a task commits, the retried task writes duplicates.
        """
        with staged(df) as staged_df:
            for _ in range(_STAGING_ATTEMPTS):
                staged_df.write.jdbc(self.url, staging_table, "append", self._options)
                [(row_count,)] = self._query(
                    f"SELECT COUNT(*) AS n FROM {staging_table}"
                ).collect()
                if row_count == staged_df.count():
                    return
                self._execute(f"DELETE FROM {staging_table}")
        raise RuntimeError(
            f"Rows were written to {staging_table} twice in every attempt."
        )

    def _query(self, query: str) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, f"({query}) answer", properties=self._options
        )

    def _has_table(self, name: str) -> bool:
        with closing(self._connect()) as connection:
            metadata = connection.getMetaData()
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name
            )
            return metadata.getTables(
                None, connection.getSchema(), stored_name, None
            ).next()

    def _execute(self, *statements: str) -> None:
        """Run statements in one transaction."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _connect(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return java.sql.DriverManager.getConnection(self.url, properties)


@contextmanager
def configured_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured by `spark.skytally.jdbc.url`.

    In local mode, fall back to `embedded_database` if the URL is not set.
    """
    if url := spark.conf.get(JDBC_URL_CONFIG_KEY, None):
        yield Database(spark, url)
    else:
        with embedded_database(spark) as database:
            yield database


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary embedded Derby database for testing and delete it on exit.

    It runs in the driver JVM and opens no port, so it requires local mode.
    """
    if not is_local(spark):
        raise ValueError(
            f"Set {JDBC_URL_CONFIG_KEY} to a database that all executors can reach."
        )
    java = spark._jvm.java
    for name, value in _DERBY_SETTINGS.items():
        java.lang.System.setProperty(name, value)
    with TemporaryDirectory(prefix="skytally-") as temp_dir:
        url = f"jdbc:derby:{temp_dir}/weather"
        java.sql.DriverManager.getConnection(f"{url};create=true").close()
        try:
            yield Database(spark, url)
        finally:
            # Derby signals a successful shutdown by raising an exception.
            with suppress(Py4JJavaError):
                java.sql.DriverManager.getConnection(f"{url};shutdown=true")


def _quote_identifier(name: str) -> str:
    return f'"{outside_name(name)}"'


def _conditional_assignments_sql(
    operator: str, arrival_column: str, columns: Sequence[str]
) -> str:
    """Build conditional `SET` assignments for `columns` and `arrival_column`.

    Each takes the source value only if `s.<arrival_column> <operator> t.<arrival_column>` holds.
    """
    condition = f"s.{_quote_identifier(arrival_column)} {operator} t.{_quote_identifier(arrival_column)}"
    quoted_columns = map(_quote_identifier, [*columns, arrival_column])
    return ", ".join(
        f"{name} = CASE WHEN {condition} THEN s.{name} ELSE t.{name} END"
        for name in quoted_columns
    )


def _recorded_since_predicate(day: date) -> str:
    return (
        f""""recorded_at" >= '{day.isoformat()} 00:00:00'"""
        if day > date.min
        else "1 = 1"
    )


def _build_partition_predicates(
    daily_counts: list[tuple], max_partitions: int, since: date
) -> list[str]:
    """Build up to `max_partitions` disjoint `recorded_at` predicates covering `since` onward."""
    target_size = sum(row_count for _, row_count in daily_counts) / max_partitions
    boundaries, cumulative_count = [], 0
    for day, row_count in daily_counts:
        if cumulative_count >= target_size * (len(boundaries) + 1):
            boundaries.append(_recorded_since_predicate(day))
        cumulative_count += row_count
    upper_bounds = [*(f"NOT ({boundary})" for boundary in boundaries), "1 = 1"]
    return [
        f"{start} AND {end}"
        for start, end in zip(
            [_recorded_since_predicate(since), *boundaries], upper_bounds
        )
    ]
