"""Jobs that apply the `row_changes` and `new_rows` feeds to the stored tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from skyledger.operators import batches, inserts
from skyledger.operators.audit import audit_changes
from skyledger.operators.changes import (
    FEED_ID_COLUMNS,
    get_table_changes,
    resolve_changes,
    refused_changes,
    row_images,
    apply_decided_changes,
)
from skyledger.operators.ids import largest_id
from skyledger.operators.linked_changes import decide_linked_changes
from skyledger.plans.frames import union_all
from skyledger.plans.scratch import materialize, materialize_all
from skyledger.schema import AIRPORTS, PASSENGERS, TICKETS, Table
from skyledger.sources.database import Database
from skyledger.sources.store import Store


def insert_rows(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    now: datetime = datetime(2025, 7, 1),
) -> DataFrame:
    """Atomically append each batch of typed rows to its target table, filling in missing ids and timestamps.

    Publishes the nine updated tables and `violations`, and returns the status of each row.
    """
    db = Database.open(spark, source)
    result = batches.insert_batches(db, db.new_rows, now)
    Store(spark, output).publish(
        base=db.origin, added=result.added, violations=result.faults
    )
    return result.verdicts


def insert_passengers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Insert new passengers, assigning missing ids and enforcing table constraints, including email uniqueness.

    Publishes `passengers` and `refused_inserts`, and returns the status of each insert.
    """
    db = Database.open(spark, source)
    results_df = materialize(
        inserts.insert_passengers(
            db.passengers, get_table_changes(db.row_changes, PASSENGERS)
        )
    )
    Store(spark, output).publish(
        base=db.origin,
        added={
            "passengers": results_df.where("status = 'INSERTED'").select(
                PASSENGERS.columns
            )
        },
        refused_inserts=results_df.where("status <> 'INSERTED'").drop("id"),
    )
    return results_df.select("change_seq", "email", "status", "id")


def upsert_passengers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest version of each changed passenger and flag any resulting duplicate emails.

    Publishes `passengers` and `unusable_changes`.
    """
    db = Database.open(spark, source)
    changes_df = get_table_changes(db.row_changes, PASSENGERS)
    store = Store(spark, output).publish(
        base=db.origin,
        passengers=inserts.upsert_passengers(db.passengers, changes_df),
        unusable_changes=inserts.get_passenger_upserts(changes_df).where(
            "fault IS NOT NULL"
        ),
    )
    return store.read("passengers")


def apply_airport_changes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply airport inserts, updates and deletes in order. Airports referenced by a flight are never deleted.

    Publishes `airports`, `row_images` and `refused_changes`.
    """
    return _apply_changes(spark, source, output, AIRPORTS)


def apply_ticket_changes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply ticket inserts, updates and deletes in order, enforcing foreign keys, including those from baggage.

    Publishes `tickets`, `row_images` and `refused_changes`.
    """
    return _apply_changes(spark, source, output, TICKETS)


def audit_airport_changes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply airport changes and log each applied change with JSON before and after images.

    Publishes `airports` and `audit_log` atomically, and returns the new audit entries.
    """
    return _audit_changes(spark, source, output, AIRPORTS)


def audit_ticket_changes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply ticket changes and log each applied change with JSON before and after images.

    Publishes `tickets` and `audit_log` atomically, and returns the new audit entries.
    """
    return _audit_changes(spark, source, output, TICKETS)


def apply_all_changes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply the entire change feed, enforcing email uniqueness and foreign keys as of each change.

    Publishes `airports`, `passengers`, `tickets` and `refused_changes` atomically, and returns each change's status.
    """
    db = Database.open(spark, source)
    feed_df = db.row_changes
    passengers_df, tickets_df = decide_linked_changes(
        db, get_table_changes(feed_df, PASSENGERS), get_table_changes(feed_df, TICKETS)
    )
    airports_df = resolve_changes(db, AIRPORTS, get_table_changes(feed_df, AIRPORTS))
    resolved_dfs = materialize_all(
        airports=airports_df, passengers=passengers_df, tickets=tickets_df
    )

    change_cols = ("change_seq", "table_name", "operation")
    unknown_table_df = (
        feed_df.where(~col("table_name").isin(*FEED_ID_COLUMNS))
        .select(*change_cols)
        .distinct()
    )
    results_df = union_all(
        [
            unknown_table_df.selectExpr(
                "*", "'INVALID' AS status", "'table_name: unknown' AS fault"
            ),
            *(
                df.withColumn("table_name", lit(name)).drop("old_row", "new_row")
                for name, df in resolved_dfs.items()
            ),
        ]
    )
    tables = {
        name: apply_decided_changes(db[name], df) for name, df in resolved_dfs.items()
    }
    Store(spark, output).publish(
        base=db.origin, refused_changes=refused_changes(results_df), **tables
    )
    return results_df.select(*change_cols, "status")


def _apply_changes(
    spark: SparkSession, source: str, output: str | None, table: Table
) -> DataFrame:
    db = Database.open(spark, source)
    resolved_df = materialize(
        resolve_changes(db, table, get_table_changes(db.row_changes, table))
    )
    store = Store(spark, output).publish(
        base=db.origin,
        row_images=row_images(resolved_df),
        refused_changes=refused_changes(resolved_df),
        **{table.name: apply_decided_changes(db[table.name], resolved_df)},
    )
    return store.read(table.name)


def _audit_changes(
    spark: SparkSession, source: str, output: str | None, table: Table
) -> DataFrame:
    db = Database.open(spark, source)
    resolved_df = materialize(
        resolve_changes(db, table, get_table_changes(db.row_changes, table))
    )
    audit_entries_df = materialize(
        audit_changes(row_images(resolved_df), table, largest_id(db.audit_log))
    )
    Store(spark, output).publish(
        base=db.origin,
        added={"audit_log": audit_entries_df.drop("change_seq")},
        refused_changes=refused_changes(resolved_df),
        **{table.name: apply_decided_changes(db[table.name], resolved_df)},
    )
    return audit_entries_df
