"""Jobs that reconstruct change history from the audit log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import audit
from skyledger.schema import TICKETS
from skyledger.sources.database import Database
from skyledger.sources.store import Store


def rows_to_json(spark: SparkSession, source: str) -> DataFrame:
    """Serialize every flight, passenger and ticket as a JSON object in the audit log format."""
    return audit.rows_to_json(Database.open(spark, source))


def audit_field_changes(spark: SparkSession, source: str) -> DataFrame:
    """List the fields changed by each logged update, with the old value, new value and user."""
    return audit.audit_field_changes(Database.open(spark, source).audit_log)


def audit_row_versions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish `row_versions`, containing every logged version of each row with its validity period."""
    versions_df = audit.audit_row_versions(Database.open(spark, source).audit_log)
    return Store(spark, output).publish(row_versions=versions_df).read("row_versions")


def tickets_as_of(
    spark: SparkSession, source: str, moment: datetime = datetime(2025, 4, 1)
) -> DataFrame:
    """Build a point-in-time snapshot of the tickets table by reverting changes logged after `moment`."""
    return audit.table_as_of(Database.open(spark, source), TICKETS, moment)


def audit_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the audit log with the stored rows and detect gaps in the log."""
    return audit.audit_reconciliation(Database.open(spark, source))
