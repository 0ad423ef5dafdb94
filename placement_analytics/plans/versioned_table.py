"""A partitioned table whose merges rewrite only the partitions they touch.

Every merge writes the partitions it changes as a new version under
``v=<n>/<column>=<value>`` and then commits a record ``_commits/<n>.json`` that
names the version of every partition. Readers use committed records only, so a
merge that stops halfway leaves the table as it was and can simply run again.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placement_analytics.sources import storage


class VersionedTable:
    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, partition_column: str) -> None:
        """``schema`` holds all columns, the partition column among them."""
        self.spark, self.folder, self.schema, self.column = spark, folder.rstrip("/"), schema, partition_column

    def _committed(self) -> tuple[int, dict[str, int]]:
        names = storage.list_names(self.spark, f"{self.folder}/_commits")
        versions = [int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()]
        if not versions:
            return 0, {}
        newest = max(versions)
        return newest, json.loads(storage.read_text(self.spark, f"{self.folder}/_commits/{newest}.json"))

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Partition values that ``rows`` hold; never more than the table has partitions."""
        return sorted(r[0] for r in rows.select(F.col(self.column).cast("string")).distinct().collect())

    def read(self, partitions: list[str] | None = None) -> DataFrame:
        """The committed rows, of the given partitions only if any are given."""
        _version, stored = self._committed()
        paths = [
            f"{self.folder}/v={version}/{self.column}={value}"
            for value, version in sorted(stored.items())
            if partitions is None or value in partitions
        ]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", self.folder).parquet(*paths).select(*self.schema.fieldNames())

    def replace(self, rows: DataFrame) -> None:
        """Replace every partition that occurs in ``rows`` by its rows there."""
        version, stored = self._committed()
        folder = f"{self.folder}/v={version + 1}"
        rows.select(*self.schema.fieldNames()).hint("rebalance", self.column).write.mode("overwrite").partitionBy(self.column).parquet(folder)
        prefix = f"{self.column}="
        written = {n[len(prefix) :]: version + 1 for n in storage.list_names(self.spark, folder) if n.startswith(prefix)}
        storage.write_text(self.spark, f"{self.folder}/_commits/{version + 1}.json", json.dumps({**stored, **written}, sort_keys=True))
