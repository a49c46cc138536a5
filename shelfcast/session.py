"""SparkSession setup and default configuration for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With a per-session class loader, each stage's codegen requests classes from the driver.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, `spark-submit` determines it.

    In local mode, use one shuffle partition per core unless explicitly configured.
    """
    builder = SparkSession.builder.appName("shelfcast")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None) is None
    ):
        spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, sc.defaultParallelism)
    return spark
