"""DataFrame access to the stored tables and raw feeds of a booking database."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.frames import empty_frame
from skyledger.plans.sizes import largest_input_bytes, with_small_tasks
from skyledger.schema import FEEDS, TABLES, get_schema_ddl
from skyledger.sources.store import SourceSnapshot, Store


class Database:
    """Exposes tables as `db.flights` or `db["flights"]`. Each DataFrame is loaded lazily and memoized."""

    def __init__(
        self,
        spark: SparkSession,
        loader: Callable[[str], DataFrame],
        origin: SourceSnapshot | None = None,
    ):
        self.spark = spark
        self.origin = origin
        self._load = cache(loader)

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, version: int | None = None
    ) -> "Database":
        """Open a directory of `<table>.parquet` datasets, or a job's output, using the declared schemas.

        A job's output contains only the tables it changed. All other tables are read from the job's source.
        """
        store = Store(spark, location, version)
        return cls(
            spark, store.database_table, SourceSnapshot(store.root, store.version)
        )

    @classmethod
    def open_in_small_tasks(
        cls, spark: SparkSession, location: str, *tables: str
    ) -> "Database":
        """Open the database in a session with bounded task sizes, for jobs that sort or aggregate entire `tables`."""
        db = cls.open(spark, location)
        max_input_bytes = max(largest_input_bytes(db[name]) for name in tables)
        return cls.open(with_small_tasks(spark, max_input_bytes), location)

    @classmethod
    def of(cls, spark: SparkSession, **tables: DataFrame) -> "Database":
        """Create a database from the given DataFrames. All other tables are empty."""
        return cls(
            spark, lambda name: empty_frame(spark, get_schema_ddl(name))
        ).replace(**tables)

    def replace(self, **tables: DataFrame) -> "Database":
        """Return a copy of this database with the given tables replaced."""
        return Database(
            self.spark, lambda name: tables[name] if name in tables else self[name]
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._load(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES or name in FEEDS:
            return self._load(name)
        raise AttributeError(name)
