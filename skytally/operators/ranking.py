"""Top-N ranking."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rank_top_n(df: DataFrame, limit: int, *order: str | Column) -> DataFrame:
    """Return the first `limit` rows in ascending `order`, with a 1-based `rank`.

    Each task keeps only its local top rows, and ranks are assigned after the limit is applied.
    """
    entry = F.struct(F.struct(*order).alias("place"), F.struct("*").alias("row"))
    return (
        df.orderBy(*order)
        .limit(limit)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .selectExpr("posexplode(entries) AS (index, entry)")
        .selectExpr("index + 1 AS rank", "entry.row.*")
    )
