"""Test helpers for running jobs on a directory of tables and querying the same tables without Spark."""

import inspect
from collections import Counter, namedtuple
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skyledger import Database, Store
from skyledger.jobs.catalog import all_jobs
from skyledger.schema import FEEDS, TABLES, get_schema_ddl
from skyledger.session import clone_session

JOBS = all_jobs()

# Jobs on tiny tables spend most of their time waiting on stages, so run several concurrently.
_POOL = ThreadPoolExecutor(6)


def _build_arrow_table(ddl: str, rows: Iterable[tuple | dict]) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE TABLE shape ({ddl.replace('timestamp_ntz', 'timestamp')})"
        )
        schema = connection.sql("FROM shape").to_arrow_table().schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_rows(path: Path, table_name: str, rows: Iterable[tuple | dict]) -> None:
    """Write one Parquet file with the schema of a table or feed. Missing columns are filled with nulls."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_build_arrow_table(get_schema_ddl(table_name), rows), path)


def write_tables(output_dir: Path, **tables: Iterable[tuple | dict]) -> Path:
    """Write every table and feed as Parquet. Omitted tables and feeds are written empty."""
    for table_name in (*TABLES, *FEEDS):
        write_rows(
            output_dir / f"{table_name}.parquet", table_name, tables.get(table_name, ())
        )
    return output_dir


def create_dataframe(
    spark: SparkSession, ddl: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from rows via Arrow, which avoids starting Python workers."""
    return spark.createDataFrame(_build_arrow_table(ddl, rows), ddl)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as named tuples."""
    table = df.toArrow()
    row_type = namedtuple("Row", table.column_names, rename=True)
    return [
        row_type(*values)
        for values in zip(*(column.to_pylist() for column in table.columns))
    ]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, rounding floats to nine decimal places."""

    def to_multiset(rows: Iterable[tuple]) -> Counter:
        return Counter(
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    assert (
        list(expected_counts - actual_counts)[:5],
        list(actual_counts - expected_counts)[:5],
    ) == ([], []), "(missing rows, unexpected rows)"


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run an action and return its stage metrics. Spark may already have evicted skipped stages."""
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    action()
    sc.listenerBus().waitUntilEmpty()
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_stage_id, sc.dagScheduler().nextStageId()),
    )
    return [sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of rows it reads from files."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


class Dataset:
    """A test database directory that caches job results, so each job runs at most once."""

    def __init__(self, spark: SparkSession, source: Path, scratch_dir: Path):
        self.spark = spark
        self.source = str(source)
        self.scratch = scratch_dir
        self._runs: dict[str, Future] = {}

    @property
    def db(self) -> Database:
        return Database.open(self.spark, self.source)

    def start(self, *job_names: str) -> None:
        """Run jobs in the background, skipping any that were already submitted."""
        for job_name in job_names:
            if job_name not in self._runs:
                self._runs[job_name] = _POOL.submit(self._run, job_name)

    def run(self, job_name: str) -> list[tuple]:
        """Run a job if needed and return its result rows."""
        self.start(job_name)
        return self._runs[job_name].result()[1]

    def columns(self, job_name: str) -> list[str]:
        """Return the column names of a job's result."""
        self.start(job_name)
        return self._runs[job_name].result()[0]

    def output(self, job_name: str) -> Store:
        """Return the store containing a job's published tables."""
        self.run(job_name)
        return Store(self.spark, str(self.scratch / job_name))

    def published(self, job_name: str, table_name: str) -> list[tuple]:
        """Return the rows of a table published by a job."""
        return collect_rows(self.output(job_name).read(table_name))

    def table(self, table_name: str) -> list[tuple]:
        """Return the rows of a source table or feed."""
        return self.sql(f"FROM {table_name}")

    def sql(self, query: str) -> list[tuple]:
        """Run a DuckDB query against the source tables and return its rows."""
        with duckdb.connect() as connection:
            for table_name in (*TABLES, *FEEDS):
                connection.execute(
                    f"CREATE VIEW {table_name} AS FROM '{self.source}/{table_name}.parquet'"
                )
            result = connection.execute(query)
            row_type = namedtuple(
                "Row", [column[0] for column in result.description], rename=True
            )
            return [row_type(*values) for values in result.fetchall()]

    def _run(self, job_name: str) -> tuple[list[str], list[tuple]]:
        job = JOBS[job_name]
        options = (
            {"output": str(self.scratch / job_name)}
            if "output" in inspect.signature(job).parameters
            else {}
        )
        result_df = job(clone_session(self.spark, {}), self.source, **options)
        return result_df.columns, collect_rows(result_df)
