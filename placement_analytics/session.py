"""Session settings the jobs rely on, and the shared folder for job outputs."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

# Settings worth having on any cluster that runs these jobs: adaptive
# execution re-plans joins, coalesces small shuffle partitions towards the
# advisory size and splits skewed ones; the scan split size keeps fact-table
# tasks near the same size. No job depends on the session time zone; UTC only
# makes displayed timestamps read as UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "placement_analytics", **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    the library never invents a machine-local one.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path


def input_key(base_dir: str) -> str:
    """A short stable key of an input location, so outputs of different inputs never mix."""
    return hashlib.sha1(os.path.normpath(base_dir).encode("utf-8")).hexdigest()[:12]


def job_dir(spark: SparkSession, name: str, base_dir: str | None = None) -> str:
    """A folder for one job's tables under the shared folder, keyed by its input location.

    Restartable jobs keep markers there; keying by input keeps a rerun over
    other tables from mistaking earlier output for its own.
    """
    parts = [shared_dir(spark), "placement_analytics", name]
    if base_dir is not None:
        parts.append(input_key(base_dir))
    return os.path.join(*parts)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job under the shared folder, for jobs that must not meet earlier output."""
    return os.path.join(shared_dir(spark), "placement_analytics", name, uuid.uuid4().hex)
