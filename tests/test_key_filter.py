"""Rows are told apart by a broadcast filter of keys, so that only possible members are shuffled."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pingwatch.operators.cleaning import split_feed
from pingwatch.operators.large_groups import with_possible_members


def test_filter_finds_every_member_and_few_others(spark):
    rows = spark.range(200_000).select(F.col("id").cast("string").alias("id"), (F.col("id") % 7).alias("n"))
    members = rows.where("id % 10 = 0").select("id", "n")
    marked = with_possible_members(rows, members, ["id", "n"], "found")
    assert marked.columns == ["id", "n", "found"]
    assert marked.where("id % 10 = 0 AND NOT found").count() == 0
    assert marked.where("id % 10 != 0 AND found").count() < 180_000 * 0.06


def test_cleaning_never_shuffles_the_feed_for_a_join(spark):
    """However many keys repeat, the feed is joined by broadcast."""
    time = F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") % 500)
    feed = spark.range(1000).select(
        F.lit("V1").alias("id"), F.lit(20.0).alias("velocidade"), time.alias("atualizado_em"), F.timestamp_seconds("id").alias("recebido_em")
    )
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr("pingwatch.operators.large_groups.BROADCAST_ROWS", 0)
            clean = split_feed(feed).clean
        assert "SortMergeJoin" not in clean._jdf.queryExecution().executedPlan().toString()
        assert clean.count() == 500
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
