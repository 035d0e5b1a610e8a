"""Spark session setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_CONF = {
    # The signal windows generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The application is single-user, and generated code compiles faster without a per-session class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Rank each date's tickers in memory to avoid creating a spillable sorter per window partition.
    "spark.sql.windowExec.buffer.in.memory.threshold": "65536",
    # Write unpivoted rows directly to their monthly partitions without sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    # Listing a table's few dozen partitions on the driver is faster than starting a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it.

    These settings only affect performance; the library returns the same results in any session.
    """
    builder = SparkSession.builder.appName("barloom").config(
        map={**_STARTUP_CONF, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in _DEFAULT_CONF.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
