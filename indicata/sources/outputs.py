"""Output folders that jobs may replace.

A job writes its new output beside the old one and then swaps the two by
renaming, so a stop at any point leaves one of them whole. The old output stays
beside the new one under a name that starts with an underscore, which Spark
readers skip; removing it is up to its owner.

A folder is replaced only when it is absent, empty, or holds an earlier output
of this library, recognised by a marker file. Other content is replaced only on
request, so a mistyped path never moves data that the library did not write.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

MARKER = "_INDICATA_OUTPUT"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise unless ``path`` is absent, empty, or an earlier output of this library."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return
    if fs.exists(hpath.suffix("/" + MARKER)):
        return
    if fs.getFileStatus(hpath).isDirectory() and len(fs.listStatus(hpath)) == 0:
        return
    raise FileExistsError(f"{path} exists and is not an output of this library; not replacing it")


def mark_output(spark: SparkSession, path: str) -> None:
    """Leave the marker that lets later runs replace ``path``."""
    fs, hpath = _fs_path(spark, path)
    fs.create(hpath.suffix("/" + MARKER), True).close()


def _beside(path: str, run: str, age: str) -> str:
    folder, _, name = path.rstrip("/").rpartition("/")
    return f"{folder}/_{name}-{run}-{age}" if folder else f"_{name}-{run}-{age}"


def _rename(spark: SparkSession, source: str, target: str) -> None:
    (fs, old), (_, new) = _fs_path(spark, source), _fs_path(spark, target)
    if not fs.rename(old, new):
        raise OSError(f"could not rename {source} to {target}")


def finish_swap(spark: SparkSession, path: str) -> None:
    """Put the new output in place where a run stopped after it had moved the old one away."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        return
    for moved in fs.globStatus(_fs_path(spark, _beside(path, "*", "old"))[1]) or []:
        written = moved.getPath().toString().removesuffix("old") + "new"
        if fs.exists(_fs_path(spark, f"{written}/{MARKER}")[1]):
            return _rename(spark, written, path)


def replace_output(spark: SparkSession, path: str, write: Callable[[str], None], foreign: bool = False) -> None:
    """Let ``write`` fill a new folder, then put it in the place of ``path``.

    With ``foreign``, content that this library did not write is moved aside as
    well. If ``write`` fails, what it wrote is removed and ``path`` is untouched.
    """
    finish_swap(spark, path)
    if not foreign:
        check_replaceable(spark, path)
    run = uuid.uuid4().hex[:12]
    new = _beside(path, run, "new")
    try:
        write(new)
        mark_output(spark, new)
    except Exception:
        fs, made = _fs_path(spark, new)
        fs.delete(made, True)
        raise
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        _rename(spark, path, _beside(path, run, "old"))
    _rename(spark, new, path)
