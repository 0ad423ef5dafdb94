"""Intermediate tables of a run, kept in the cluster's shared folder.

A table written there cuts the lineage of what follows and survives the loss
of any executor. Each run writes under a fresh name and removes only tables it
wrote itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from placement_analytics.session import shared_dir
from placement_analytics.sources import storage


class Workspace:
    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.root = f"{shared_dir(spark).rstrip('/')}/placement_analytics/llm/{uuid.uuid4().hex}"
        self.written: set[str] = set()

    def save(self, frame: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
        """Write ``frame`` and return it read back from the written table."""
        path = f"{self.root}/{name}"
        frame.write.parquet(path, compression=compression)
        self.written.add(path)
        return self.spark.read.schema(frame.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Remove a table this workspace wrote and nothing reads any more."""
        storage.remove_written_this_run(self.spark, f"{self.root}/{name}", self.written)
