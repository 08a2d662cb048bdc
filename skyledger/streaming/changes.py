"""Streaming change data capture (CDC) for one table. Apart from redeliveries, changes must arrive in `change_seq` order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from skyledger.functions import exprs
from skyledger.operators.audit import audit_changes
from skyledger.operators.changes import (
    get_table_changes,
    resolve_changes,
    get_final_row_states,
    referenced_ids,
    row_images,
)
from skyledger.operators.ids import read_largest_id
from skyledger.plans.pruning import BatchKeys
from skyledger.plans.scratch import materialize
from skyledger.schema import AIRPORTS, TICKETS, Table
from skyledger.sources.database import Database
from skyledger.sources.store import Version
from skyledger.streaming.base import TableStream


class ChangeStream(TableStream):
    """Applies changes to one table and records each change's status in `decisions`. Other tables are not modified."""

    feed, sequence, ordered = "row_changes", "change_seq", True
    table: Table

    def create_tables(self, version: Version) -> None:
        version.write_sorted(self.table.name, self.db[self.table.name], "id")
        for fk in self.table.foreign_keys:
            version.write_sorted(
                f"known_{fk.parent}", self.db[fk.parent].select("id"), "id"
            )
        version.write_sorted(
            "referenced_ids", referenced_ids(self.db, self.table).distinct(), "id"
        )
        version.declare(
            "decisions",
            "change_seq bigint, id bigint, status string, fault string",
            "change_seq",
        )

    def new_rows(self, batch_df: DataFrame) -> DataFrame:
        return self.unseen(get_table_changes(batch_df, self.table), "decisions")

    def apply(self, df: DataFrame, version: Version) -> None:
        table, ids = self.table, BatchKeys(df, "id")
        parent_dfs = {
            fk.parent: self.stored(f"known_{fk.parent}", BatchKeys(df, fk.name))
            for fk in table.foreign_keys
        }
        db = Database.of(
            self.db.spark, **parent_dfs, **{table.name: self.stored(table.name, ids)}
        )
        self.record(
            materialize(
                resolve_changes(db, table, df, self.stored("referenced_ids", ids))
            ),
            version,
        )

    def record(self, resolved_df: DataFrame, version: Version) -> None:
        """Merge resolved changes into the table and append their statuses to `decisions`."""
        value_columns = [f"row.{field.name}" for field in self.table.value_fields]
        final_states_df = get_final_row_states(resolved_df).selectExpr(
            "id", *value_columns, "row IS NULL AS gone"
        )
        version.merge(self.table.name, final_states_df, key=["id"], deleted="gone")
        version.append(
            "decisions", resolved_df.select("change_seq", "id", "status", "fault")
        )


class TicketChangeStream(ChangeStream):
    """Maintains `tickets` and reports the state and change counts of every ticket in the change feed."""

    table = TICKETS

    def result(self) -> DataFrame:
        count_exprs = exprs(
            "count_if(status = 'APPLIED') AS n_applied",
            "count_if(status <> 'APPLIED') AS n_skipped",
        )
        counts_df = (
            self.store.read("decisions")
            .where("id IS NOT NULL")
            .groupBy(expr("id AS ticket_id"))
            .agg(*count_exprs)
        )
        value_columns = [field.name for field in TICKETS.value_fields]
        return counts_df.join(
            self.store.read("tickets"), expr("ticket_id = id"), "left"
        ).selectExpr(
            "ticket_id",
            "id IS NOT NULL AS present",
            *value_columns,
            "n_applied",
            "n_skipped",
        )


class AuditStream(ChangeStream):
    """Maintains `airports` and `audit_log`. New audit entries include their `change_seq`."""

    table = AIRPORTS

    def create_tables(self, version: Version) -> None:
        super().create_tables(version)
        audit_df = self.db.audit_log
        version.write(
            "audit_log",
            audit_df.selectExpr(
                "id", "bigint(NULL) AS change_seq", *audit_df.columns[1:]
            ),
        )
        version.notes["last_audit_id"] = read_largest_id(audit_df)

    def record(self, resolved_df: DataFrame, version: Version) -> None:
        super().record(resolved_df, version)
        images_df = row_images(resolved_df)
        version.append(
            "audit_log",
            audit_changes(
                images_df, self.table, after=lit(version.notes["last_audit_id"])
            ),
        )
        version.notes["last_audit_id"] += images_df.count()

    def result(self) -> DataFrame:
        return self.store.additions("audit_log")
