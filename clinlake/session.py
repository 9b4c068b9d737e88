"""Spark session setup with defaults tuned for the pipeline's jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Streams accept arbitrarily late records, so they need a disk-backed state store.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Static settings that cannot be changed after the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # The daily job generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Results do not depend on these settings; they only affect performance and how values are shown.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON compresses more than 10x, so the default split size would give a task gigabytes to sort.
    "spark.sql.files.maxPartitionBytes": "64m",
    # Landing folders hold many small files; the default open cost would pack too few per task.
    "spark.sql.files.openCostInBytes": "256k",
    # A page can be hundreds of kilobytes; the default batch size of 4096 could exhaust task memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Unlike the default INT96, this encoding has statistics, so timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Multi-table writes keep one file writer open per table instead of sorting first.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    **STATE_STORE_SETTINGS,
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. `spark-submit` and `overrides` take precedence over the defaults."""
    settings = {**STARTUP_SETTINGS, **(overrides or {})}
    spark = SparkSession.builder.appName("clinlake").config(map=settings).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_SETTINGS.items():
        if key not in settings and not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings and restore them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
