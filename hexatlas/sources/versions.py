"""Data that is written again and again under one name.

Every write goes to a folder of its own, ``version=N-<id>``, and counts once it
committed (Spark's ``_SUCCESS`` marker).  A write that dies midway is never read
and what was there before stays in force; nothing is overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def committed(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """Number and folder of every committed version under ``root``, oldest first."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in fs.listStatus(path) if fs.exists(path) else ():
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append((int(name.removeprefix("version=").split("-", 1)[0]), f"{root.rstrip('/')}/{name}"))
    return sorted(found)


def latest(spark: SparkSession, root: str) -> str:
    """Folder of the newest committed version."""
    found = committed(spark, root)
    if not found:
        raise FileNotFoundError(f"nothing was written under {root} yet")
    return found[-1][1]


def next_version(spark: SparkSession, root: str, suffix: str = "") -> str:
    """A fresh folder for the version after the newest one."""
    found = committed(spark, root)
    number = found[-1][0] + 1 if found else 1
    return f"{root.rstrip('/')}/version={number:08d}-{uuid.uuid4().hex[:12]}{suffix}"
