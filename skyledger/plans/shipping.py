"""Distribute this library to the executors, for the few steps that run Python code on them."""

import io
import threading
import zipfile
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession

from skyledger import filesystem
from skyledger.plans.scratch import get_shared_folder

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = f"skyledger-{uuid4().hex}.zip"
_distribution_lock = threading.Lock()


def distribute_library(spark: SparkSession) -> None:
    """Make this library importable on the application's executors. Subsequent calls are no-ops."""
    spark_context = spark.sparkContext
    with _distribution_lock:
        # If the package is not a directory, it was already distributed as an archive via --py-files.
        if not _PACKAGE_DIR.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in spark_context.listFiles
        ):
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for source_file in _PACKAGE_DIR.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(_PACKAGE_DIR.parent))
        archive_path = f"{filesystem.TemporaryDirectory(spark, get_shared_folder(spark)).path}/{_ARCHIVE_NAME}"
        filesystem.create_file_atomically(spark, archive_path, zip_buffer.getvalue())
        spark_context.addPyFile(filesystem.qualify_path(spark, archive_path))
