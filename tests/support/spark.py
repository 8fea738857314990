"""Helpers for temporarily overriding Spark configuration and inspecting query plans."""

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame, SparkSession

# Disable AQE and automatic broadcast joins so that only explicit salting can mitigate key skew.
STATIC_SHUFFLE_CONF = {
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, object]) -> Iterator[None]:
    """Override session configuration within a `with` block and restore it on exit."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final adaptive (AQE) plan."""
    df.collect()
    return get_physical_plan(df)


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_counts = Counter(df.selectExpr("spark_partition_id()").collect())
    return max(partition_counts.values()) / partition_counts.total()


def max_shuffle_rows(df: DataFrame) -> float:
    """Execute the query and return the row count of its largest shuffle stage."""
    row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", get_final_plan(df)
    )
    return max(map(float, row_counts), default=0)
