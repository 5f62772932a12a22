"""Five-minute windows over arrival days that are split into many files."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from pingwatch.streaming.windows import current_windows, start_line_windows

SCHEMA = "codigo_linha string, velocidade double, atualizado_em timestamp, recebido_em timestamp"


def test_files_of_a_day_may_come_in_any_order(spark, tmp_path):
    """Twenty files, two reports to each of ten windows, hours shuffled; later files reopen no closed window."""
    day = datetime(2024, 5, 6)
    landing = str(tmp_path / "landing")
    for i in range(20):
        at = day + timedelta(hours=(i * 7) % 10 * 2, minutes=1)
        rows = [("022", float("nan") if i % 2 else 0.0, at, at + timedelta(seconds=30))]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 4).parquet(landing)
    query = start_line_windows(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    query.awaitTermination()
    found = current_windows(spark, str(tmp_path / "out")).agg(
        F.count("*"), F.min("total_rows"), F.max("total_rows"), F.sum("zero_rows"), F.sum("null_rows")
    ).first()
    assert tuple(found) == (10, 2, 2, 10, 0)
