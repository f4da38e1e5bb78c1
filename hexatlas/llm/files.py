"""Files that tasks write themselves, on any file system that a URI names."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyarrow import fs
from pyspark.sql import DataFrame

from hexatlas.session import staging_path


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI (or local path) and the path on it."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def publish(uri: str, write: Callable) -> None:
    """Write a file under a temporary name, then give it its own.

    A task that runs twice writes the same bytes twice and renames twice, so
    readers only ever see whole files.  ``write`` gets the open stream.
    """
    system, path = file_system(uri)
    folder, name = os.path.split(path)
    system.create_dir(folder, recursive=True)
    attempt = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(attempt, compression=None) as out:
        write(out)
    system.move(attempt, path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back: later steps reuse it,
    and a lost executor costs no more than the step at hand."""
    path = staging_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shuffle_partitions(spark) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
