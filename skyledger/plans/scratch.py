"""Materialization and cleanup of intermediate tables on the cluster's shared storage."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from skyledger.filesystem import TemporaryDirectory
from skyledger.plans.concurrency import run_concurrently
from skyledger.session import is_local

# Parquet options for tables with one row per line or record. The v2 writer delta-encodes sequential numbers.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(2**23),
}

_scope: ContextVar[TemporaryDirectory | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may fall back on a temporary one."""
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
    return spark_context.getCheckpointDir()


def new_output_folder(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, for results without an explicit output path."""
    return f"{get_shared_folder(spark)}/skyledger-output-{uuid4().hex}"


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path for intermediate files, kept until the active `scratch_scope` (or else the application) ends."""
    parent = _scope.get() or TemporaryDirectory(spark, get_shared_folder(spark))
    return f"{parent.path}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate files on exit, so that they don't accumulate in long-running jobs."""
    with closing(
        TemporaryDirectory(spark, get_shared_folder(spark))
    ) as folder, _use_scratch_folder(folder):
        yield


class IterationCheckpoints:
    """Manages the intermediate files of a loop in which each iteration reads only the previous iteration's output."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._parent = new_scratch_folder(spark)
        self._latest: TemporaryDirectory | None = None

    @contextmanager
    def next(self) -> Iterator[None]:
        """Keep the files created inside the block, and delete the previous iteration's files once it completes."""
        folder = TemporaryDirectory(self._spark, self._parent)
        with _use_scratch_folder(folder):
            yield
        if self._latest:
            self._latest.close()
        self._latest = folder


def materialize(
    frame: DataFrame, partition_by: str | list[str] | None = None, **options: str
) -> DataFrame:
    """Write `frame` to Parquet with the given `options` and read it back, so that it is computed only once.

    The copy survives executor loss, truncates the lineage and gives the optimizer an accurate size. A Spark
    checkpoint would retain the size estimate instead, which compounds with every iteration of a loop.
    """
    spark = frame.sparkSession
    folder = new_scratch_folder(spark)
    writer = frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.options(**options).parquet(folder, partitionBy=partition_by)
    return spark.read.schema(frame.schema).parquet(folder)


def materialize_all(**frames: DataFrame) -> dict[str, DataFrame]:
    """Materialize independent DataFrames concurrently."""
    spark = next(iter(frames.values())).sparkSession
    return dict(
        zip(
            frames,
            run_concurrently(
                spark, [partial(materialize, frame) for frame in frames.values()]
            ),
        )
    )


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete any intermediate files it created."""
    folder = new_scratch_folder(spark)
    with scratch_scope(spark):
        result = compute()
        result.write.parquet(folder)
    return spark.read.schema(result.schema).parquet(folder)


@contextmanager
def _use_scratch_folder(folder: TemporaryDirectory) -> Iterator[None]:
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
