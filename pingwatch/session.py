"""Where jobs put their outputs and checkpoints.

Outputs and checkpoints must live in storage every executor can reach. A job
takes an explicit output path; when none is given it uses a folder under the
session's ``pingwatch.output.dir`` setting, else under the cluster's
``spark.checkpoint.dir``. Nothing here falls back to a machine-local folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "pingwatch.output.dir"


class MissingLocationError(RuntimeError):
    """Neither an output folder nor a checkpoint folder is configured."""


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir`` or the context's checkpoint dir."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise MissingLocationError("set spark.checkpoint.dir to a folder shared by all executors")


def ensure_checkpointing(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the session's shared checkpoint folder."""
    location = checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(location)
    return location


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_dir(spark)}/pingwatch-output"


def stable_output(spark: SparkSession, job: str, source: str) -> str:
    """A folder for ``job`` that is the same on every run over ``source`` (for resumable jobs)."""
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/{digest}"


def fresh_output(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job``."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
