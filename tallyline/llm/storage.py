"""Shared storage: staged tables, and files that tasks write and read themselves.

Everything lies under the session's shared work folder, so any executor can read
what another one wrote, and a lost executor loses nothing that was staged.
"""

from __future__ import annotations

import uuid
from typing import BinaryIO

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame

from tallyline.session import fresh_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a shared Parquet table and read it back, which cuts its lineage."""
    return written(df, fresh_dir(df.sparkSession, name))


def written(df: DataFrame, path: str) -> DataFrame:
    """The same at a new path that the caller knows, and can delete once the table is of no more use."""
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(folder: str) -> tuple[arrow_fs.FileSystem, str]:
    """The file system of a folder's URI or absolute path, and the path in it."""
    return arrow_fs.FileSystem.from_uri(folder)


def write_new_file(folder: str, suffix: str, parts) -> str:
    """Write a file under a name no other task attempt uses, and return that name.

    A retried or speculative task writes another file. Only the name that the
    successful attempt returns enters a manifest, so leftovers are never read.
    """
    system, path = file_system(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    with system.open_output_stream(f"{path}/{name}", compression=None) as out:
        for part in parts:
            out.write(part)
    return name


def open_file(folder: str, name: str) -> BinaryIO:
    system, path = file_system(folder)
    return system.open_input_file(f"{path}/{name}")


def delete_file(folder: str, name: str) -> None:
    """Remove a file that this run wrote with ``write_new_file`` and has read to its end."""
    system, path = file_system(folder)
    system.delete_file(f"{path}/{name}")
