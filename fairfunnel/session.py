"""SparkSession builders for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    # Recording the Python call site of every column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # No job adds classes to a session. With isolation enabled, codegen queries the driver for every unresolved name.
    "spark.sql.artifact.isolation.enabled": "false",
    # Larger jobs exceed the default cache size of 100 generated classes, and streams reuse theirs across batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Unlike Spark's default (INT96), this type has the statistics that readers need to skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Listing a few hundred directories is faster on the driver than in a distributed job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with adaptive skew join handling and the UTC time zone."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def with_shuffle_partitions(spark: SparkSession, n_partitions: int) -> SparkSession:
    """Return a new session with the same config but a different shuffle partition count, leaving ``spark`` as is."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", str(n_partitions))
    return session


def build_stateful_session(spark: SparkSession) -> SparkSession:
    """Build a stateful streaming session with one partition per core, since every batch commits every state store."""
    session = with_shuffle_partitions(spark, spark.sparkContext.defaultParallelism)
    # Merge a hot key's events into session windows before the shuffle.
    session.conf.set(
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true"
    )
    return session
