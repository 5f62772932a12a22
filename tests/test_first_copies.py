"""The clean table holds the first copy of every report, unchanged."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from pingwatch.operators.completeness import dedup_pings
from pingwatch.plans.feeds import raw_pings
from pingwatch.streaming import dedup
from pingwatch.streaming.dedup import clean_table, write_first_copies


def test_clean_table_keeps_whole_first_copies_across_repeated_batches(spark, odd_dir):
    table = f"{spark.conf.get('pingwatch.output.dir')}/clean-{uuid.uuid4().hex}"
    feed = raw_pings(spark, odd_dir)
    # Every third speed becomes NaN for the test, which must not turn into NULL.
    feed = feed.withColumn("velocidade", F.when(F.unix_seconds("recebido_em") % 3 == 0, float("nan")).otherwise(F.col("velocidade")))
    middle = feed.agg(F.percentile_approx("recebido_em", 0.5)).first()[0]
    early, late = feed.where(F.col("recebido_em") <= middle), feed.where(F.col("recebido_em") > middle)
    for number, batch in ((0, early), (1, late), (1, late), (0, early)):
        write_first_copies(batch, number, table)
    out = clean_table(spark, feed.schema, table)
    assert out.columns == feed.columns
    keys = feed.groupBy("id", "atualizado_em").agg(F.min("recebido_em").alias("recebido_em"))
    columns = ["id", "atualizado_em", "recebido_em"]
    assert out.select(columns).exceptAll(keys.select(columns)).count() == 0 and out.count() == keys.count()
    assert out.exceptAll(feed).count() == 0
    assert out.where(F.isnan("velocidade")).count() > 0


def test_only_reports_whose_key_repeats_are_compared(spark, monkeypatch):
    """Whole reports are shuffled only where their key occurs again, in the batch or in the table."""
    compared = []

    def counting(rows, *args, **kwargs):
        compared.append(rows.count())
        return dedup_pings(rows, *args, **kwargs)

    monkeypatch.setattr(dedup, "dedup_pings", counting)
    table = f"{spark.conf.get('pingwatch.output.dir')}/clean-{uuid.uuid4().hex}"
    number = F.col("id")
    rows = spark.range(3000).select(
        F.when(number % 1000 > 0, F.concat(F.lit("V"), number % 2990)).alias("id"),
        F.timestamp_seconds(F.lit(1_700_000_000)).alias("atualizado_em"),
        F.timestamp_seconds(F.lit(1_700_000_000) + number).alias("recebido_em"),
    )
    write_first_copies(rows.where("recebido_em < timestamp_seconds(1700002000)"), 0, table)
    write_first_copies(rows.where("recebido_em >= timestamp_seconds(1700002000)"), 1, table)
    assert max(compared) < 300
    out = clean_table(spark, rows.schema, table)
    first = rows.groupBy("id", "atualizado_em").agg(F.min("recebido_em").alias("recebido_em"))
    assert out.exceptAll(first).count() == 0 and out.count() == first.count()
