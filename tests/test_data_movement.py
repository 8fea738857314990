"""Tests that stored historical data is not shuffled or copied unnecessarily."""

import pytest

from skytally.operators import sieve
from skytally.schemas import LONG, READING, TEXT, make_schema
from skytally.session import staged
from skytally.sources.keyed_table import KeyedTable
from skytally.streaming import rapid_changes
from tests.support.builders import ago, reading, make_readings_df
from tests.support.compare import values
from tests.support.spark import settings, max_shuffle_rows

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def test_lookups_and_reads_shuffle_only_rows_matching_large_batch(spark, tmp_path):
    schema = make_schema(id=LONG, note=TEXT)
    table = KeyedTable(spark, str(tmp_path), schema, ["id"], "DATE '2024-02-15'")
    table.write_snapshot(spark.range(180_000).selectExpr("id", "'old' AS note"))
    batch_df = spark.range(0, 180_000, 3).selectExpr("id", "'new' AS note")
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            60_000 <= max_shuffle_rows(table.matching(batch_df).select("id")) < 62_000
        )
        table.replace("batch", batch_df, batch_df)
        assert 60_000 <= max_shuffle_rows(table.rows()) < 62_000
        groups = (
            table.rows()
            .selectExpr("note", "id % 3 = 0 AS sent")
            .groupBy("note", "sent")
        )
        assert sorted(groups.count().collect()) == [
            ("new", True, 60_000),
            ("old", False, 120_000),
        ]


@pytest.mark.parametrize("most_blocks", [1, 1000])
def test_bloom_filter_joins_match_plain_joins_regardless_of_saturation(
    spark, monkeypatch, most_blocks
):
    monkeypatch.setattr(sieve, "_MOST_BLOCKS", most_blocks)
    df = spark.range(3000).selectExpr(
        "id", "nullif(id % 1500, 6) AS a", "string(id % 2) AS b"
    )
    keys_df = df.filter("id % 3 = 0").selectExpr("int(a) AS a", "b")
    for join_fn, join_type in (
        (sieve.semi_join, "left_semi"),
        (sieve.anti_join, "left_anti"),
    ):
        expected = df.join(keys_df, ["a", "b"], join_type).orderBy("id").collect()
        assert join_fn(df, keys_df, 10**6).orderBy("id").collect() == expected


def make_four_partition_history(spark, days_ago):
    template_df = make_readings_df(spark, reading()).withColumnsRenamed(
        {"recorded_at": "latest"}
    )
    ids_df = spark.range(0, 40_000, 1, 4).toDF("n")
    return ids_df.crossJoin(template_df.hint("broadcast")).selectExpr(
        "* EXCEPT (event_id)",
        "string(n) AS event_id",
        f"latest - make_dt_interval({days_ago}) AS recorded_at",
    )
