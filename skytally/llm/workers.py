"""Utilities for running this package's Python code on executors."""

import io
import zipfile
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import SparkSession

import skytally
from skytally.session import scratch_folder
from skytally.sources.folders import get_fs_and_path

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this package to Python workers and limit Arrow batches to a few megabytes.

    Spark's default batch of 10,000 rows is tens of megabytes of documents, and the JVM and the
    worker each keep several copies. A byte limit already set on the session is not overridden.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "4m")
    _distribute_package_once(spark.sparkContext, spark)


def slice_by_bytes(
    batch: pa.RecordBatch, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices with under `max_bytes` of `column` data, not counting each slice's first row."""
    sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // max_bytes, prepend=-1))
    for start, stop in zip(starts, [*starts[1:], len(sizes)]):
        yield batch.slice(start, stop - start)


@cache
def _distribute_package_once(context: SparkContext, spark: SparkSession) -> None:
    package_dir = Path(skytally.__file__).parent
    if not package_dir.is_dir():
        return  # Imported from an archive that `spark-submit` already distributed to the executors.
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    fs, zip_path = get_fs_and_path(spark, f"{scratch_folder(spark, 'package')}.zip")
    stream = fs.create(zip_path)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    context.addPyFile(fs.makeQualified(zip_path).toString())
