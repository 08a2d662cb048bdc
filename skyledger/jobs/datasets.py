"""Jobs for exporting tables, sampling and generating test data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.draws import DEFAULT_SEED
from skyledger.operators import generate
from skyledger.operators.sampling import sample_database
from skyledger.plans.frames import union_all
from skyledger.schema import CSV_TABLES
from skyledger.sources.csv_files import read_csv_text, csv_record_sql, write_csv
from skyledger.sources.database import Database
from skyledger.sources.store import Store


def export_tables_csv(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the seven loadable tables as CSV files that round-trip losslessly, and return the records."""
    return _publish_csv(Database.open(spark, source), output)


def sample_test_database(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    fraction: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish a random sample of flights with all related rows, and return the sampled ids for each table."""
    sample_db = sample_database(Database.open(spark, source), fraction, seed)
    table_names = [table.name for table in CSV_TABLES]
    store = Store(spark, output).publish(
        **{name: sample_db[name] for name in table_names}
    )
    return union_all(
        store.read(name).selectExpr(f"'{name}' AS table_name", "id")
        for name in table_names
    )


def make_dataset(
    spark: SparkSession,
    output: str | None = None,
    airports: int = 25,
    airlines: int = 10,
    planes: int = 30,
    flights: int = 1000,
    passengers: int = 5000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish a synthetic dataset with the given row counts as loadable CSV files, and return the records."""
    sizes = generate.TableSizes(airports, airlines, planes, flights, passengers)
    return _publish_csv(generate.generate_database(spark, sizes, seed), output)


def generate_dataset(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run `make_dataset` with the row counts of an existing database."""
    sizes = generate.get_table_sizes(Database.open(spark, source))
    return make_dataset(
        spark, output, *sizes._replace(airports=max(sizes.airports, 2)), seed=seed
    )


def generate_flights(
    spark: SparkSession, source: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate as many random flights as the source contains, using its airports, airlines and planes."""
    return generate.generate_flights(Database.open(spark, source), seed=seed)


def generate_tickets(
    spark: SparkSession, source: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate random tickets for existing flights, distributed evenly across existing passengers."""
    return generate.generate_tickets(Database.open(spark, source), seed)


def generate_baggage(
    spark: SparkSession, source: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate one random baggage record per ticket for exactly 70% of existing tickets."""
    return generate.generate_baggage(Database.open(spark, source), seed=seed)


def _publish_csv(db: Database, output: str | None) -> DataFrame:
    """Write one CSV directory per table, then read back and return all records."""
    store = Store(db.spark, output)
    with store.new_version() as version:
        for table in CSV_TABLES:
            version.write_files(table.name, partial(write_csv, db[table.name], table))
    return union_all(
        read_csv_text(db.spark, store.folder(table.name), table).selectExpr(
            f"'{table.name}' AS table_name",
            "bigint(id) AS id",
            f"{csv_record_sql(table)} AS record",
        )
        for table in CSV_TABLES
    )
