"""SparkSession helpers with settings tuned for these jobs. The jobs also run with any other session."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Jobs create their own sessions. A shared class loader lets them reuse compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Each sort, aggregate and broadcast allocates a full page (up to 64 MB by default). A task can hold 8,192 pages.
    "spark.buffer.pageSize": "2m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, `spark-submit` determines it."""
    builder = SparkSession.builder.appName("skyledger").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None) is None:
        spark.conf.set(
            _SHUFFLE_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism
        )
    return spark


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with isolated temporary views, copying the config of `spark` and applying `overrides`."""
    session = spark.newSession()
    for name, value in {**spark.conf.getAll, **overrides}.items():
        if session.conf.get(name, None) != value:
            session.conf.set(name, value)
    return session


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, without separate executor processes."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None
