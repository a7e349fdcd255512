"""Measure the shuffle disk usage of a Spark workload."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path

from pyspark.sql import SparkSession


def _get_shuffle_file_sizes(spark: SparkSession) -> dict[Path, int]:
    sizes = {}
    for local_dir in (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    ):
        for file in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes


def measure_shuffle_bytes(spark: SparkSession, workload: Callable[[], object]) -> int:
    """Return the shuffle bytes written by `workload`. Files are polled while it runs because Spark deletes them later."""
    initial_sizes, observed_sizes = _get_shuffle_file_sizes(spark), {}
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(workload)
        while wait([future], timeout=0.5).not_done:
            observed_sizes |= _get_shuffle_file_sizes(spark)
        future.result()
    return sum(
        size
        for file, size in (observed_sizes | _get_shuffle_file_sizes(spark)).items()
        if file not in initial_sizes
    )
