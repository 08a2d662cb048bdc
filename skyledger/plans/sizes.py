"""Input size estimates and partition sizing that don't require running a Spark job."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import clone_session

# Spark's file splits are at least SPLIT_BYTES. Expensive per-row work justifies a task for much less input.
SPLIT_BYTES = 4 * 2**20
COSTLY_BYTES_PER_TASK = 2**18

# Narrow rows expand to about 10x their Parquet size in a sort or aggregation, and about 3x in a shuffle.
SMALL_TASK_BYTES = 8 * 2**20


def largest_input_bytes(df: DataFrame) -> int:
    """Return the size of the largest source that `df` reads. Spark reports a very large value if a size is unknown."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to use the whole cluster."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def with_small_tasks(spark: SparkSession, input_bytes: int) -> SparkSession:
    """Clone the session so that task count grows with input, not task size. Split sizes apply only to the clone's own reads.

    The initial shuffle partition count scales with `input_bytes`, and AQE coalesces partitions that turn out small.
    """
    conf = spark._jsparkSession.sessionState().conf()
    advisory_size_key = "advisoryPartitionSizeInBytes"
    initial_partitions_key = "coalescePartitions.initialPartitionNum"
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    aqe_settings = {
        advisory_size_key: min(
            parse_bytes(spark.conf.get(f"spark.sql.adaptive.{advisory_size_key}")),
            2 * SMALL_TASK_BYTES,
        ),
        initial_partitions_key: max(
            conf.numShufflePartitions(), 4 * input_bytes // SMALL_TASK_BYTES
        ),
    }
    settings = {
        f"spark.sql.adaptive.{name}": str(value) for name, value in aqe_settings.items()
    }
    settings["spark.sql.files.maxPartitionBytes"] = str(
        min(conf.filesMaxPartitionBytes(), SMALL_TASK_BYTES)
    )
    settings["spark.sql.files.openCostInBytes"] = str(
        min(conf.filesOpenCostInBytes(), SMALL_TASK_BYTES // 8)
    )
    return clone_session(spark, settings)


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small input by its unique `key` before expensive per-row work. Large inputs are left unchanged."""
    input_bytes = largest_input_bytes(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        input_bytes // COSTLY_BYTES_PER_TASK,
    )
    return (
        df.repartition(num_partitions, key)
        if num_partitions > max(2 * input_bytes / SPLIT_BYTES, 1)
        else df
    )
