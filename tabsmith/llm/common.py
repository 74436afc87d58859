"""Helpers shared by the corpus operators: stored tables, shared files and Arrow batches in tasks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsmith.session import scratch_path, shared_folder, ship_package

#: Words are separated by the ASCII white-space characters, as Python's ``bytes.split()`` does.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in shared storage and read it back.

    Later readers neither recompute it nor depend on the executors that made it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_tasks(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Run ``work`` over the Arrow batches of every partition, with this package at hand in each task."""
    ship_package(df.sparkSession)
    return df.mapInArrow(work, schema)


def text_bytes(column: str = "text"):
    """A text column as UTF-8 bytes, so that tasks need not decode it."""
    return F.col(column).cast("binary")


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str], least_rows: int = 100_000) -> Iterator[dict[str, np.ndarray]]:
    """Columns of sorted batches as NumPy arrays, cut only where the integer ``keys`` change.

    The rows of one group come together; several groups share a piece of about ``least_rows``.
    """
    held: list[dict[str, np.ndarray]] = []
    n = 0

    def joined() -> dict[str, np.ndarray]:
        return {c: np.concatenate([h[c] for h in held]) for c in held[0]}

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append({c: batch.column(c).to_numpy(zero_copy_only=False) for c in batch.schema.names})
        n += batch.num_rows
        if n < least_rows:
            continue
        rows = joined()
        change = np.zeros(n, bool)
        for k in keys:
            change[1:] |= rows[k][1:] != rows[k][:-1]
        cuts = np.flatnonzero(change)
        if len(cuts):
            cut = cuts[-1]
            yield {c: v[:cut] for c, v in rows.items()}
            held, n = [{c: v[cut:] for c, v in rows.items()}], n - cut
        else:
            held = [rows]
    if held:
        yield joined()


def file_system(address: str) -> tuple[pafs.FileSystem, str]:
    """The Arrow file system of an address such as ``file:/...``, ``hdfs://...`` or ``s3://...``, and the path in it."""
    if address.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + address.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(address)


def new_file(folder: str, stem: str, suffix: str) -> str:
    """A file name that no other attempt of a task uses.

    Readers take names from the table that the successful attempts returned, so what a lost or
    repeated attempt has written is never read.
    """
    return f"{folder}/{stem}-{uuid.uuid4().hex}{suffix}"


def write_file(address: str, pieces: Iterable[bytes]) -> int:
    """Write the pieces as one file and return its size in bytes."""
    store, path = file_system(address)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    size = 0
    with store.open_output_stream(path, compression=None) as out:
        for piece in pieces:
            out.write(piece)
            size += len(piece)
    return size


def read_file(address: str) -> bytes:
    store, path = file_system(address)
    with store.open_input_file(path) as f:
        return f.read()
