"""Where outputs go: configured folders, stable and fresh job folders."""

from __future__ import annotations

from pingwatch.session import OUTPUT_DIR_CONF, checkpoint_dir, fresh_output, output_root, stable_output


def test_output_folders_follow_the_session(spark):
    root = output_root(spark)
    assert root == spark.conf.get(OUTPUT_DIR_CONF).rstrip("/")
    assert stable_output(spark, "job", "/data/a") == stable_output(spark, "job", "/data/a")
    assert stable_output(spark, "job", "/data/a") != stable_output(spark, "job", "/data/b")
    assert fresh_output(spark, "job") != fresh_output(spark, "job")
    assert fresh_output(spark, "job").startswith(f"{root}/job/")
    assert checkpoint_dir(spark)


def test_output_root_falls_back_to_the_checkpoint_folder(spark):
    configured = spark.conf.get(OUTPUT_DIR_CONF)
    spark.conf.unset(OUTPUT_DIR_CONF)
    try:
        assert output_root(spark) == f"{checkpoint_dir(spark)}/pingwatch-output"
    finally:
        spark.conf.set(OUTPUT_DIR_CONF, configured)
