"""Streaming ingestion of ticket CSV records. Apart from redeliveries, records must arrive in `record_id` order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyledger.operators.records import (
    inspect_records,
    filter_records_by_table,
    typed_columns_sql,
)
from skyledger.plans.joins import lookup_join
from skyledger.plans.pruning import BatchKeys
from skyledger.schema import TICKETS
from skyledger.sources.store import Version
from skyledger.streaming.base import TableStream

_LINEAGE_COLUMNS = ("record_id", "delivery_id", "line_no", "raw_text")


class TicketCsvStream(TableStream):
    """Loads the first valid record for each id into `tickets` and routes all others to `quarantine`.

    Foreign keys are not validated, since parent rows may arrive later.
    """

    feed, sequence, ordered = "csv_records", "record_id", True

    def create_tables(self, version: Version) -> None:
        version.declare("tickets", f"{TICKETS.ddl}, record_id bigint", sorted_by="id")
        version.declare("seen_records", "record_id bigint", sorted_by="record_id")
        version.declare(
            "quarantine",
            "record_id bigint, delivery_id bigint, line_no int, raw_text string, status string, reason string",
        )

    def new_rows(self, batch_df: DataFrame) -> DataFrame:
        inspected_df = inspect_records(
            self.unseen(
                filter_records_by_table(batch_df, [TICKETS]).distinct(), "seen_records"
            ),
            [TICKETS],
        )
        return inspected_df.selectExpr(
            *_LINEAGE_COLUMNS, "status", "reason", *typed_columns_sql(TICKETS)
        )

    def apply(self, df: DataFrame, version: Version) -> None:
        valid_df = df.where("status IS NULL")
        existing_df = self.stored("tickets", BatchKeys(valid_df, "id"))
        first_records_df = (
            valid_df.groupBy("id")
            .agg(expr("min(record_id) AS first_record"))
            .join(existing_df, "id", "left_anti")
        )
        joined_df = lookup_join(df, first_records_df, "id")
        is_accepted = "record_id <=> first_record"
        rejection_exprs = (
            "coalesce(status, 'DUPLICATE') AS status",
            "coalesce(reason, 'id: primary_key') AS reason",
        )
        version.append(
            "tickets",
            joined_df.where(is_accepted).selectExpr(*TICKETS.columns, "record_id"),
        )
        version.append(
            "quarantine",
            joined_df.where(f"NOT {is_accepted}").selectExpr(
                *_LINEAGE_COLUMNS, *rejection_exprs
            ),
        )
        version.append("seen_records", df.select("record_id"))

    def result(self) -> DataFrame:
        return self.store.read("tickets")
