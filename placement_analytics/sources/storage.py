"""File-system steps that Spark's writers do not cover: markers and atomic replacement.

Everything goes through Hadoop's FileSystem API, so the same code works on
HDFS, object stores and local folders. Replacement uses FileContext's rename
with OVERWRITE, which swaps the previous file for the new one in one step, so
a reader sees either the old document or the new one, never a part of either.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _hadoop_conf(spark: SparkSession):
    return spark.sparkContext._jsc.hadoopConfiguration()


def _path(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    return _path(spark, path).getFileSystem(_hadoop_conf(spark))


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_path(spark, path)))


def resolved(spark: SparkSession, path: str) -> str:
    """The full path of something that exists, the same however it was spelled."""
    return _fs(spark, path).resolvePath(_path(spark, path)).toString()


def make_dirs(spark: SparkSession, path: str) -> None:
    _fs(spark, path).mkdirs(_path(spark, path))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    if not exists(spark, path):
        return []
    return [status.getPath().getName() for status in _fs(spark, path).listStatus(_path(spark, path))]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file (a marker or a commit record), replacing it atomically."""
    tmp = f"{path}.{uuid.uuid4().hex}.tmp"
    out = _fs(spark, tmp).create(_path(spark, tmp), True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    replace_file(spark, tmp, path)


def read_text(spark: SparkSession, path: str) -> str:
    stream = _fs(spark, path).open(_path(spark, path))
    try:
        reader = _jvm(spark).java.io.BufferedReader(
            _jvm(spark).java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` onto ``target`` in one step, replacing any previous ``target``."""
    jvm = _jvm(spark)
    target_path = _path(spark, target)
    make_dirs(spark, target_path.getParent().toString())
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target_path.toUri(), _hadoop_conf(spark))
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(_path(spark, source), target_path, options)


def staging_dir(target: str) -> str:
    """A fresh sibling folder for one run's intermediate output."""
    return f"{target.rstrip('/')}._staging-{uuid.uuid4().hex}"


def remove_staging(spark: SparkSession, path: str) -> None:
    """Remove a staging folder that this run created with :func:`staging_dir`."""
    if "._staging-" not in path:
        raise ValueError(f"refusing to remove {path!r}: not a staging folder of this library")
    _fs(spark, path).delete(_path(spark, path), True)


def remove_written_this_run(spark: SparkSession, path: str, written: set[str]) -> None:
    """Remove a folder that this process wrote earlier in the same run (listed in ``written``)."""
    if path not in written:
        raise ValueError(f"refusing to remove {path!r}: it was not written by this run")
    _fs(spark, path).delete(_path(spark, path), True)
    written.discard(path)


def single_part_file(spark: SparkSession, folder: str, suffix: str) -> str:
    """The one data file Spark wrote into ``folder``."""
    names = [n for n in list_names(spark, folder) if n.startswith("part-") and n.endswith(suffix)]
    if len(names) != 1:
        raise RuntimeError(f"expected one {suffix} part file in {folder}, found {len(names)}")
    return f"{folder.rstrip('/')}/{names[0]}"


def _glob_escape(text: str) -> str:
    return "".join("\\" + ch if ch in "{}[]*?\\" else ch for ch in text)


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as it is, one file as a glob matching it."""
    status = _fs(spark, path).getFileStatus(_path(spark, path))
    if status.isDirectory():
        return path
    parent, name = path.rstrip("/").rsplit("/", 1)
    return f"{parent}/{_glob_escape(name[:-1])}[{name[-1]}]"
