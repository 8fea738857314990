"""Versioned file exports that round-trip without data loss.

Each run writes a new revision of an export as a numbered directory of part files::

    <output>/hourly_trends.csv/000001/part-...
    <output>/hourly_trends.csv/000002/part-...

The current revision is the highest-numbered one with a `_SUCCESS` marker. A rerun therefore
replaces an export atomically and only on success, and nothing is overwritten or deleted. Writes
return the exported data, read back with the declared schema.
"""

from pyspark.sql import DataFrame, Row, SparkSession

from skytally.session import checkpoint_sorted
from skytally.sources.folders import children, exists, get_fs_and_path

_SUCCESS_MARKER = "_SUCCESS"

_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "ignoreNullFields": "false",
}

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Write and read options per format. An unquoted empty CSV field is null regardless of `nullValue`;
# setting it to a sentinel prevents quoted empty strings from also being read as null.
_FORMAT_OPTIONS = {
    "parquet": ({}, {}),
    "json": (_JSON_OPTIONS, {**_JSON_OPTIONS, "mode": "FAILFAST"}),
    "csv": (
        _CSV_OPTIONS,
        {
            **_CSV_OPTIONS,
            "mode": "FAILFAST",
            "multiLine": "true",
            "nullValue": "\0null\0",
        },
    ),
}


def export(
    rows: DataFrame, folder: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Write `rows` as Parquet, as JSON Lines with RFC 3339 timestamps, or as CSV with a header."""
    write_options, read_options = _FORMAT_OPTIONS[file_format]
    path = _next_revision(rows.sparkSession, get_export_path(folder, name, file_format))
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.save(path, file_format, **write_options)
    return rows.sparkSession.read.load(path, file_format, rows.schema, **read_options)


def export_if_nonempty(
    rows: DataFrame, folder: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Like `export`, but write no part files, not even a header, if `rows` is empty.

    An existing export is still superseded, by a revision containing only a `_SUCCESS` marker.
    """
    rows = checkpoint_sorted(rows)
    if not rows.isEmpty():
        return export(rows, folder, name, file_format)
    spark = rows.sparkSession
    path = get_export_path(folder, name, file_format)
    if get_current_revision(spark, path):
        fs, marker_path = get_fs_and_path(
            spark, f"{_next_revision(spark, path)}/{_SUCCESS_MARKER}"
        )
        fs.create(marker_path, False).close()
    return rows


def get_current_revision(spark: SparkSession, path: str) -> str | None:
    """Return the latest complete revision's path, or None if it is missing or has no part files."""
    latest = _get_latest_complete_revision(spark, path)
    has_part_files = latest and any(
        name.startswith("part-") for name in children(spark, latest)
    )
    return latest if has_part_files else None


def list_superseded_revisions(spark: SparkSession, path: str) -> list[str]:
    """List revisions older than the latest complete one, which a retention policy may expire."""
    latest = _get_latest_complete_revision(spark, path)
    revisions = list(_list_revisions(spark, path).values())
    return revisions[: revisions.index(latest)] if latest else []


def take_first_rows(exported_df: DataFrame, n: int) -> list[Row]:
    """Return the first `n` rows of a DataFrame returned by `export`, in write order."""
    sort_key = "struct(_metadata.file_name, _metadata.file_block_start, monotonically_increasing_id())"
    return (
        exported_df.selectExpr("*", f"{sort_key} AS place")
        .orderBy("place")
        .drop("place")
        .take(n)
    )


def get_export_path(folder: str, name: str, file_format: str) -> str:
    """Return the base directory containing an export's revisions."""
    return f"{folder}/{name}.{file_format}"


def _list_revisions(spark: SparkSession, path: str) -> dict[int, str]:
    """Map revision numbers to paths in ascending order, including incomplete revisions."""
    names = sorted(filter(str.isdecimal, children(spark, path)), key=int)
    return {int(name): f"{path}/{name}" for name in names}


def _get_latest_complete_revision(spark: SparkSession, path: str) -> str | None:
    revisions_desc = reversed(_list_revisions(spark, path).values())
    return next(
        (
            folder
            for folder in revisions_desc
            if exists(spark, f"{folder}/{_SUCCESS_MARKER}")
        ),
        None,
    )


def _next_revision(spark: SparkSession, path: str) -> str:
    return f"{path}/{max(_list_revisions(spark, path), default=0) + 1:06d}"
