"""Readers of the report's input tables, always against declared schemas."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from placement_analytics.sources.schemas import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """The stored columns do not match the declared schema."""


def _same_type(declared: T.DataType, stored: T.DataType) -> bool:
    if declared == stored:
        return True
    # A timestamp written without zone adjustment reads as TIMESTAMP_NTZ; both
    # carry the same instant when the writer used UTC.
    timestamps = (T.TimestampType, T.TimestampNTZType)
    return isinstance(declared, timestamps) and isinstance(stored, timestamps)


def check_schema(stored: T.StructType, declared: T.StructType, what: str) -> None:
    stored_types = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored_types:
            problems.append(f"missing column {field.name}")
        elif not _same_type(field.dataType, stored_types[field.name]):
            problems.append(
                f"column {field.name} is {stored_types[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_declared(
    spark: SparkSession, path: str, schema: T.StructType, what: str | None = None
) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``, failing when the files disagree.

    Only the footer is read for the check; the scan itself uses the declared
    schema, so column pruning and filter pushdown reach the files.
    """
    # JSON columns may repeat an object's member, which is valid; the last one counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    stored = spark.read.parquet(path).schema
    check_schema(stored, schema, what or path)
    return spark.read.schema(schema).parquet(path)


def check_every_file(table: DataFrame, schema: T.StructType) -> None:
    """Fail when any file behind ``table`` disagrees with ``schema``.

    A column that one file lacks would otherwise load as nulls. Only footers are
    read, several at a time; meant for the files of one load, not a whole table.
    """
    spark = table.sparkSession

    def check(file: str) -> None:
        check_schema(spark.read.parquet(file).schema, schema, file)

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(check, map(unquote, table.inputFiles())))


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the known tables stored as ``<base_dir>/<name>.parquet``."""
    return read_declared(spark, table_path(base_dir, name), TABLE_SCHEMAS[name], name)


@dataclass(frozen=True)
class ReportTables:
    """The four tables behind the placement report."""

    line_item: DataFrame
    campaign: DataFrame
    metrics_daily: DataFrame
    site_timezone: DataFrame


def read_report_tables(spark: SparkSession, base_dir: str) -> ReportTables:
    return ReportTables(
        line_item=read_table(spark, base_dir, "line_item"),
        campaign=read_table(spark, base_dir, "campaign"),
        metrics_daily=read_table(spark, base_dir, "metrics_daily"),
        site_timezone=read_table(spark, base_dir, "site_timezone"),
    )
