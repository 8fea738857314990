"""Row-level upserts and deletes on plain Parquet, which has no `MERGE`.

Rewriting the affected date partitions would rewrite most of a table whenever corrections reach far
back. Instead, the table is merge-on-read: each batch writes one new folder with its added rows and
tombstones (`retired=true`), and a read is a union and an anti-join. To limit the folder count,
consecutive folders are compacted into a single `fold` folder::

    <table>/000000007-snapshot/recorded_date=2024-02-15/filed_date=2024-02-15/
    <table>/000000024-fold-1-000000008/retired=false/recorded_date=.../filed_date=.../
    <table>/000000025-changes-<label>/retired=false/
    <table>/000000025-changes-<label>/retired=true/

A folder becomes visible once Spark writes its `_SUCCESS` marker, so each batch commits atomically.
Nothing is overwritten or deleted, so a DataFrame always sees the table as of the time it was read.
"""

from collections.abc import Iterable, Sequence
from functools import lru_cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skytally.functions import named
from skytally.operators.sieve import anti_join, semi_join
from skytally.schemas import DATE, LOCATION_KEY, LONG, make_schema
from skytally.sources.folders import children

COMPACTION_THRESHOLD = 16

# Nearly all rows in a batch share one date, so split each date to keep writes and reads parallel.
_CHANGE_PARTITIONS_PER_DAY = 16

# A load skips the shuffle within these limits. Extra files are those beyond one per partition.
_MAX_ROWS_PER_TASK = 10_000_000
_EXTRA_FILES_PER_TASK = 32
_ROWS_PER_EXTRA_FILE = 10_000


class KeyedTable:
    """A keyed merge-on-read table that supports a single writer and concurrent readers.

    Rows are stored with the `revision` that wrote them and are partitioned by `key_date`. Tables
    with a `recorded_at` column are partitioned by `recorded_date` and `filed_date` instead.
    `filed_date` is the key date if that is more than a day from `recorded_date`, and
    `recorded_date` otherwise. This lets both lookback queries and key lookups prune partitions
    while keeping roughly one partition per day.

    Args:
        spark: The Spark session.
        path: The table's root folder. A table that has never been written to reads as empty.
        schema: The declared table schema.
        key: The columns that identify a row, or a group of rows that are always replaced together.
        key_date: A SQL expression that derives a date from the key, so lookups can skip files.
        fold_after: The number of change sets, or compacted folders at one level, that triggers an
            incremental compaction. This never rewrites the snapshot; only `compact` does.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        key_date: str,
        fold_after: int | None = COMPACTION_THRESHOLD,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.fold_after = fold_after
        self._dates = {"key_date": key_date}
        self._partitions = ["key_date"]
        if "recorded_at" in schema.names:
            recorded_date = "date(recorded_at)"
            filed_date = f"IF(abs(datediff({key_date}, {recorded_date})) > 1, {key_date}, {recorded_date})"
            self._dates |= {"recorded_date": recorded_date, "filed_date": filed_date}
            self._partitions = ["recorded_date", "filed_date"]
        self._stored = make_schema(
            schema, revision=LONG, **dict.fromkeys(self._dates, DATE)
        )
        self._identity = [*self.key, *self._dates, "revision"]
        # Committed folders are immutable, so their listings, scans and counts can be cached.
        self._entries: dict[str, list[str]] = {}
        self._scan_partitioned = lru_cache(lambda subpath: self._scan([subpath]))
        self._count_retired = lru_cache(
            lambda *folders: self._half(folders, retired=True).count()
        )

    def is_created(self) -> bool:
        """Return whether the table has a committed write, even an empty one."""
        return bool(self._live_folders())

    def read(self) -> DataFrame:
        """Return the current rows, including the derived date and revision columns."""
        folders = self._live_folders()
        rows = self._half(folders, retired=False)
        if tombstone_folders := [
            folder for folder in folders if "retired=true" in self._entries[folder]
        ]:
            tombstones = self._half(tombstone_folders, retired=True).select(
                *self._identity
            )
            rows = anti_join(rows, tombstones, self._count_retired(*tombstone_folders))
        return rows

    def rows(self) -> DataFrame:
        """Return the current rows with only the declared columns."""
        return self.read().selectExpr(*self.schema.names)

    def stream_additions(self) -> DataFrame:
        """Stream the rows added by change sets. A failed write can produce duplicates."""
        reader = self.spark.readStream.schema(self.schema)
        return reader.parquet(f"{self.path}/*-changes-*/retired=false/*.parquet")

    def on_dates(self, column: str, reference_df: DataFrame, date: str) -> DataFrame:
        """Return current rows whose `column` matches the SQL expression `date` on `reference_df`.

        The distinct dates are collected to the driver to enable partition pruning. The result is
        bounded by the number of calendar days.
        """
        if not self.is_created():
            return self.read()
        return self._on_days(column, _count_rows_per_day(reference_df, date))

    def since(self, reference_df: DataFrame, date: str) -> DataFrame:
        """Return current rows with a key date on or after the earliest `date` in `reference_df`."""
        if not self.is_created():
            return self.read()
        (min_day,) = reference_df.selectExpr(f"min(unix_date({date}))").first()
        return self.read().filter(
            "false" if min_day is None else f"key_date >= {_date_literal(min_day)}"
        )

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the current rows that match `keys`. Very few non-matching rows are shuffled."""
        daily_counts = (
            _count_rows_per_day(keys, self._dates["key_date"])
            if self.is_created()
            else {}
        )
        candidates = self._on_days("key_date", daily_counts)
        return semi_join(candidates, keys.select(*self.key), sum(daily_counts.values()))

    def changes(self, label: str) -> DataFrame:
        """Return a change set's added rows and its tombstones, which are flagged as `retired`."""
        folder = self._committed(label)
        if folder is None:
            raise KeyError(f"{self.path} has no change set {label}.")
        return _union_changes(
            self._half([folder], retired=False), self._half([folder], retired=True)
        )

    def commit(
        self, label: str, added: DataFrame, retired: DataFrame | None = None
    ) -> None:
        """Insert `added` and delete `retired`, unless this label is already committed.

        The `retired` rows must come from `read`.
        """
        if self._committed(label):
            return
        revision = self._next_revision()
        retired = (
            self._scan([])
            if retired is None
            else retired.selectExpr(*self._stored.names)
        )
        rows = _union_changes(self._stamped(added, revision), retired)
        rows = self._by_date(rows, _CHANGE_PARTITIONS_PER_DAY)
        self._write(rows, f"{revision:09d}-changes-{label}", ["retired"])
        while self._fold():
            pass

    def replace(self, label: str, keys: DataFrame, rows: DataFrame) -> None:
        """Replace all rows that match `keys` with `rows`, deleting keys that have no new row."""
        self.commit(label, rows, self.matching(keys))

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the input rows whose keys are not in the table."""
        return rows.join(self.matching(rows), self.key, "left_anti")

    def write_snapshot(self, rows: DataFrame) -> None:
        """Replace the table's contents with a new snapshot of `rows`."""
        revision = self._next_revision()
        rows = self._by_date(self._stamped(rows, revision))
        self._write(rows, f"{revision:09d}-snapshot", self._partitions)

    def load(self, rows: DataFrame) -> None:
        """Like `write_snapshot`, but skip the shuffle if the rows are already clustered by date.

        The check requires an extra scan, so the input should be backed by files.
        """
        revision = self._next_revision()
        rows = self._stamped(rows, revision)
        rows = rows if self._lie_by_date(rows) else self._by_date(rows)
        self._write(rows, f"{revision:09d}-snapshot", self._partitions)

    def compact(self) -> None:
        """Write the current rows as a new snapshot."""
        self.write_snapshot(self.read())

    def superseded_folders(self) -> list[str]:
        """List folders replaced by a snapshot or compaction. A retention policy may expire them."""
        live_folders = self._live_folders()
        cutoff = max(
            (name for name in live_folders if _parse_folder_kind(name) != "changes"),
            default="",
        )
        superseded = [
            name
            for name in self._folders()
            if name < cutoff and name not in live_folders
        ]
        return [f"{self.path}/{name}" for name in superseded]

    def _on_days(self, column: str, epoch_days: Iterable[int | None]) -> DataFrame:
        days = {day for day in epoch_days if day is not None}
        rows = self.read().filter(_date_in_predicate(column, days))
        if column not in self._partitions:
            candidate_days = {day + offset for day in days for offset in (-1, 0, 1)}
            rows = rows.filter(_date_in_predicate("filed_date", candidate_days))
        return rows

    def _fold(self) -> bool:
        """Compact the latest folders if enough share a level. Return whether compaction ran."""
        latest_folders = self._live_folders()[-(self.fold_after or 0) :]
        levels = {_parse_compaction_level(folder) for folder in latest_folders}
        if len(latest_folders) != self.fold_after or len(levels) > 1:
            return False
        added = self._half(latest_folders, retired=False)
        tombstones = self._half(latest_folders, retired=True)
        rows = _union_changes(
            added.join(tombstones, self._identity, "left_anti"),
            tombstones.join(added, self._identity, "left_anti"),
        )
        name = f"{self._next_revision():09d}-fold-{levels.pop() + 1}-{_parse_first_revision(latest_folders[0])}"
        self._write(self._by_date(rows), name, ["retired", *self._partitions])
        return True

    def _folders(self) -> list[str]:
        return [name for name in children(self.spark, self.path) if name[:9].isdigit()]

    def _is_complete(self, folder: str) -> bool:
        if "_SUCCESS" not in self._entries.get(folder, []):
            self._entries[folder] = children(self.spark, f"{self.path}/{folder}")
        return "_SUCCESS" in self._entries[folder]

    def _live_folders(self) -> list[str]:
        """List committed folders not superseded by a later snapshot or compaction, oldest first."""
        live_folders = []
        for folder in reversed(self._folders()):
            if (
                not live_folders or folder < _parse_first_revision(live_folders[0])
            ) and self._is_complete(folder):
                live_folders.insert(0, folder)
        return live_folders

    def _committed(self, label: str) -> str | None:
        attempts = (name for name in self._folders() if name[9:] == f"-changes-{label}")
        return next(filter(self._is_complete, attempts), None)

    def _next_revision(self) -> int:
        return max((int(name[:9]) for name in self._folders()), default=0) + 1

    def _half(self, folders: Sequence[str], retired: bool) -> DataFrame:
        """Read the folders' tombstones if `retired` is true, otherwise their added rows."""
        partition_dir = f"retired={str(retired).lower()}"
        subpaths = [
            f"{folder}/{partition_dir}"
            for folder in folders
            if partition_dir in self._entries[folder]
        ]
        subpaths += [
            folder
            for folder in folders
            if _parse_folder_kind(folder) == "snapshot" and not retired
        ]
        scans = [
            self._scan(
                [path for path in subpaths if _parse_folder_kind(path) == "changes"]
            )
        ]
        scans += [
            self._scan_partitioned(path)
            for path in subpaths
            if _parse_folder_kind(path) != "changes"
        ]
        return reduce(lambda rows, df: rows.unionByName(df), scans)

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        if paths := [f"{self.path}/{subpath}" for subpath in parts]:
            return self.spark.read.schema(self._stored).parquet(*paths)
        empty_array = f"CAST(array() AS ARRAY<{self._stored.simpleString()}>)"
        return self.spark.sql(f"SELECT inline({empty_array}) LIMIT 0")

    def _stamped(self, rows: DataFrame, revision: int) -> DataFrame:
        date_exprs = [f"{expr} AS {name}" for name, expr in self._dates.items()]
        return rows.to(self.schema).selectExpr(
            "*", f"{revision}L AS revision", *date_exprs
        )

    def _lie_by_date(self, rows: DataFrame) -> bool:
        """Return whether a write without a shuffle would be parallel and produce few files."""
        num_tasks, total_rows, max_task_rows, extra_files = (
            rows.select(*self._partitions, *named(task="spark_partition_id()"))
            .groupBy("task", *self._partitions)
            .agg(*named(in_file="count(*)"))
            .select("*", *named(in_task="sum(in_file) OVER (PARTITION BY task)"))
            .selectExpr(
                "count(DISTINCT task)",
                "sum(in_file)",
                "max(in_task)",
                f"count(*) - count(DISTINCT {', '.join(self._partitions)})",
            )
            .first()
        )
        if num_tasks < 2 or max_task_rows > _MAX_ROWS_PER_TASK:
            return False
        return extra_files <= min(
            num_tasks * _EXTRA_FILES_PER_TASK, total_rows / _ROWS_PER_EXTRA_FILE
        )

    def _by_date(self, rows: DataFrame, partitions_per_day: int = 1) -> DataFrame:
        """Rebalance rows by date. Adaptive query execution splits large partitions further."""
        return (
            rows.selectExpr(
                "*", f"pmod(hash({', '.join(self.key)}), {partitions_per_day}) AS part"
            )
            .hint("rebalance", self._partitions[0], "part")
            .drop("part")
        )

    def _write(self, rows: DataFrame, folder: str, partition_cols: list[str]) -> None:
        date_col = self._partitions[0]
        location_cols = [name for name in LOCATION_KEY if name in self.schema.names]
        (
            rows.sortWithinPartitions(
                *dict.fromkeys([*partition_cols, date_col, *location_cols, *self.key])
            )
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(f"{self.path}/{folder}", partitionBy=partition_cols)
        )


def _parse_folder_kind(folder: str) -> str:
    return folder.split("-")[1]


def _parse_compaction_level(folder: str) -> int | None:
    """Return how many times a folder's changes have been compacted, or None for a snapshot."""
    if _parse_folder_kind(folder) == "fold":
        return int(folder.split("-")[2])
    return 0 if _parse_folder_kind(folder) == "changes" else None


def _parse_first_revision(folder: str) -> str:
    """Return the first revision that a folder covers."""
    return {"snapshot": "", "fold": folder[-9:], "changes": folder[:9]}[
        _parse_folder_kind(folder)
    ]


def _union_changes(added: DataFrame, retired: DataFrame) -> DataFrame:
    flagged_additions = added.selectExpr("*", "false AS retired")
    return flagged_additions.unionByName(retired.selectExpr("*", "true AS retired"))


def _count_rows_per_day(rows: DataFrame, date: str) -> dict[int | None, int]:
    return dict(
        rows.selectExpr(f"unix_date({date}) AS day").groupBy("day").count().collect()
    )


def _date_in_predicate(column: str, days: Iterable[int]) -> str:
    date_literals = ", ".join(map(_date_literal, sorted(days)))
    return f"{column} IN ({date_literals})" if date_literals else "false"


def _date_literal(day: int) -> str:
    return f"date_from_unix_date({day:d})"
