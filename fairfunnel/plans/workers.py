"""Utilities for running Python code on Spark executors."""

import io
import threading
import zipfile
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession

from fairfunnel.sources.scratch import new_scratch_location

_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip file so that executors can import it without having it installed."""
    package_dir = Path(__file__).resolve().parents[1]
    archive_name = f"{package_dir.name}-sources.zip"
    with _ship_lock:
        if not package_dir.is_dir() or any(
            path.endswith(archive_name) for path in spark.sparkContext.listFiles
        ):
            return
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for source in package_dir.rglob("*.py"):
                zip_file.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        target = new_scratch_location(spark) / archive_name
        target.write_bytes(archive.getvalue())
        spark.sparkContext.addPyFile(target.uri)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int, key: str | None = None
) -> Iterator[pa.RecordBatch]:
    """Concatenate record batches into batches of about ``n_bytes``.

    If the input is sorted by a non-null ``key``, no key is split across output batches.
    """
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffered_bytes += batch.nbytes
        split_index = batch[key].index(batch[key][-1]).as_py() if key else len(batch)
        if buffered_bytes >= n_bytes and (
            split_index or buffer and buffer[-1][key][-1] != batch[key][0]
        ):
            yield pa.concat_batches([*buffer, batch[:split_index]])
            buffer, batch = [], batch[split_index:]
            buffered_bytes = batch.nbytes
        if len(batch):
            buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)
