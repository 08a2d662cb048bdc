"""Standard reports and integrity checks on the stored database."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import checks, reports, sql_catalog
from skyledger.plans.frames import union_all
from skyledger.schema import TABLES
from skyledger.sources.database import Database
from skyledger.sources.statistics import STATISTICS_TABLE, publish_with_statistics
from skyledger.sources.store import Store


def table_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows of all nine tables."""
    return reports.table_row_counts(Database.open(spark, source))


def avg_rows_per_table(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean number of rows per table from exact counts."""
    return reports.avg_rows_per_table(table_row_counts(spark, source))


def avg_rows_from_stats(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the nine tables with row-count statistics and compute the mean row count from the statistics alone."""
    db = Database.open(spark, source)
    store = Store(spark, output)
    publish_with_statistics(store, {name: db[name] for name in TABLES})
    return recorded_avg_rows(spark, store.root)


def recorded_avg_rows(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean row count from statistics published by `avg_rows_from_stats`, without scanning the tables."""
    return reports.avg_rows_per_table(Store(spark, source).read(STATISTICS_TABLE)).toDF(
        "avg_records_per_table"
    )


def next_ids(spark: SparkSession, source: str) -> DataFrame:
    """Return the next available id for each table."""
    return reports.next_ids(Database.open(spark, source))


def busiest_departure_airport(spark: SparkSession, source: str) -> DataFrame:
    """Name the airport with the most departures."""
    return reports.busiest_departure_airport(Database.open(spark, source))


def airline_flight_counts(
    spark: SparkSession, source: str, more_than: int = 5
) -> DataFrame:
    """Count flights per airline name and return the counts above `more_than` in ascending order."""
    return reports.airline_flight_counts(Database.open(spark, source), more_than)


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find orphaned foreign keys in the stored tables."""
    return checks.check_foreign_keys(
        Database.open_in_small_tasks(spark, source, "tickets", "baggage")
    )


def run_reports(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Register the SQL catalog, publish the five standard reports together and return their row counts."""
    db = Database.open(spark, source)
    sql_catalog.register_all(db)
    row_counts = reports.table_row_counts(db)
    tables = {
        "table_row_counts": row_counts,
        "avg_rows_per_table": reports.avg_rows_per_table(row_counts),
        "busiest_departure_airport": reports.busiest_departure_airport(db),
        "airline_flight_counts": reports.airline_flight_counts(db),
        "flight_summary": spark.table("flight_summary"),
    }
    store = Store(spark, output).publish(**tables)
    return union_all(
        store.read(name).selectExpr(f"'{name}' AS report", "count(*) AS n_rows")
        for name in tables
    )


def run_sql(spark: SparkSession, source: str, query: str) -> DataFrame:
    """Run a SQL query over the nine tables, the view `flight_summary` and the function `occupied_capacity`."""
    sql_catalog.register_all(Database.open(spark, source))
    return spark.sql(query)
