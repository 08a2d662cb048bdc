"""Site activity streams. They use event time and accept out-of-order requests."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyledger.functions import exprs
from skyledger.functions.times import hour_start, interval, seconds_between, time_bucket
from skyledger.operators.requests import select_requests
from skyledger.plans.frames import union_all
from skyledger.plans.joins import lookup_join
from skyledger.plans.pruning import BatchKeys
from skyledger.plans.running import preceding, with_running_aggregates
from skyledger.sources.store import Version
from skyledger.streaming.base import TableStream

SESSION_GAP = timedelta(minutes=30)
CONVERSION_WINDOW = timedelta(minutes=30)


class HourlyRequestStream(TableStream):
    """Maintains `hourly_counts`: distinct request and passenger counts per request kind and clock hour.

    Structured Streaming has no exact distinct count. Instead, the state store tracks when each request and
    passenger was first seen within an hour, and each batch counts only first occurrences. State is one small
    entry per value, and partial aggregation combines a high-volume passenger's requests before the shuffle.
    """

    feed, sequence = "app_requests", "request_seq"
    _KEY = ("hour_start", "kind")

    def create_tables(self, version: Version) -> None:
        version.declare(
            "hourly_counts",
            "hour_start timestamp_ntz, kind string, n_requests bigint, n_passengers bigint",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        values_df = stream_df.where("requested_at IS NOT NULL").selectExpr(
            f"{hour_start('requested_at')} AS hour_start",
            "kind",
            "stack(2, true, request_seq, false, passenger_id) AS (is_request, value)",
            "current_timestamp() AS batch_time",
        )
        grouped_values = values_df.where("value IS NOT NULL").groupBy(
            *self._KEY, "is_request", "value"
        )
        return grouped_values.agg(expr("min(batch_time) = max(batch_time) AS is_new"))

    def new_rows(self, batch_df: DataFrame) -> DataFrame:
        count_aggs = exprs(
            "count_if(is_request) AS n_requests",
            "count_if(NOT is_request) AS n_passengers",
        )
        return batch_df.where("is_new").groupBy(*self._KEY).agg(*count_aggs)

    def apply(self, new_df: DataFrame, version: Version) -> None:
        existing_df = self.store.read("hourly_counts").join(
            new_df, list(self._KEY), "left_semi"
        )
        sum_aggs = exprs(
            "sum(n_requests) AS n_requests", "sum(n_passengers) AS n_passengers"
        )
        version.merge(
            "hourly_counts",
            existing_df.unionByName(new_df).groupBy(*self._KEY).agg(*sum_aggs),
            key=self._KEY,
        )

    def result(self) -> DataFrame:
        return self.store.read("hourly_counts")


class SessionStream(TableStream):
    """Maintains `sessions`: each passenger's requests, split at inactivity gaps longer than `SESSION_GAP`.

    Sessions are merged as intervals, so earlier requests are never reread. A late request can extend a
    session or merge two, in which case the superseded rows are deleted. `session_window` would require
    either re-emitting every session in every batch or dropping late requests.
    """

    feed, sequence = "app_requests", "request_seq"
    _COUNTS = {
        "n_requests": "count(*)",
        "n_searches": "count_if(kind = 'search')",
        "n_bookings": "count_if(kind IN ('book', 'reserve'))",
    }

    def create_tables(self, version: Version) -> None:
        counts_ddl = ", ".join(f"{name} bigint" for name in self._COUNTS)
        ddl = f"passenger_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, {counts_ddl}"
        version.declare("sessions", ddl, sorted_by="passenger_id")
        version.declare("seen_requests", "request_seq bigint", sorted_by="request_seq")

    def new_rows(self, batch_df: DataFrame) -> DataFrame:
        valid_df = batch_df.where(
            "passenger_id IS NOT NULL AND requested_at IS NOT NULL"
        )
        requests_df = valid_df.select(
            "request_seq", "passenger_id", "requested_at", "kind"
        ).distinct()
        return self.unseen(requests_df, "seen_requests")

    def apply(self, new_df: DataFrame, version: Version) -> None:
        # Requests in the same `SESSION_GAP`-sized time bucket always share a session, so pre-aggregate them.
        new_intervals_df = new_df.groupBy(
            *exprs(
                "passenger_id", f"{time_bucket('requested_at', SESSION_GAP)} AS slot"
            )
        ).agg(
            *exprs("min(requested_at) AS started_at", "max(requested_at) AS ended_at"),
            *exprs(
                *(f"{count_sql} AS {name}" for name, count_sql in self._COUNTS.items())
            ),
        )
        sessions_df = self.stored("sessions", BatchKeys(new_df, "passenger_id"))
        session_start_sql = f"if(started_at <= covered_until + {interval(SESSION_GAP)}, NULL, started_at)"
        intervals_df = with_running_aggregates(
            union_all([sessions_df, new_intervals_df]),
            ["passenger_id"],
            ["started_at", "slot"],
            {"covered_until": preceding.max("ended_at")},
            {"last_start": preceding.max(session_start_sql)},
        ).selectExpr("*", f"coalesce({session_start_sql}, last_start) AS session_start")

        # Also emit each stored session under its old start time, so that key is deleted if it no longer starts a session.
        merge_keys_sql = "explode(array_distinct(array(session_start, if(slot IS NULL, started_at, session_start)))) AS key"
        session_aggs = exprs(
            "max(ended_at) AS ended_at",
            *(f"sum({name}) AS {name}" for name in self._COUNTS),
            "every(key <> session_start) AS absorbed",
            "count(slot) > 0 AS grown",
        )
        merged_df = (
            intervals_df.selectExpr("*", merge_keys_sql)
            .groupBy("passenger_id", "key")
            .agg(*session_aggs)
        )
        changes_df = (
            merged_df.where("absorbed OR grown")
            .drop("grown")
            .withColumnRenamed("key", "started_at")
        )
        version.merge(
            "sessions",
            changes_df,
            key=["passenger_id", "started_at"],
            deleted="absorbed",
        )
        version.append("seen_requests", new_df.select("request_seq"))

    def result(self) -> DataFrame:
        return self.store.read("sessions")


class ConversionStream(TableStream):
    """Maintains `conversions`: each web booking with the passenger's latest prior search within `CONVERSION_WINDOW`.

    A search may arrive after its booking. Each batch therefore rereads its passengers' stored requests in the
    same and adjacent time buckets, and updates bookings whose latest prior search has just arrived.
    """

    feed, sequence = "app_requests", "request_seq"

    def create_tables(self, version: Version) -> None:
        ddl = "request_seq bigint, kind string, passenger_id bigint, requested_at timestamp_ntz, slot bigint"
        version.declare("requests", ddl, sorted_by="slot")
        version.declare("seen_requests", "request_seq bigint", sorted_by="request_seq")
        version.declare(
            "conversions",
            "request_seq bigint, passenger_id bigint, search_seq bigint, wait_seconds bigint",
        )

    def new_rows(self, batch_df: DataFrame) -> DataFrame:
        time_bucket_sql = f"{time_bucket('requested_at', CONVERSION_WINDOW)} AS slot"
        requests_df = select_requests(
            batch_df,
            ["search", "book"],
            "kind",
            "passenger_id",
            "requested_at",
            time_bucket_sql,
        )
        return self.unseen(requests_df, "seen_requests")

    def apply(self, new_df: DataFrame, version: Version) -> None:
        lookup_keys_df = new_df.selectExpr(
            "passenger_id", "explode(sequence(slot - 1, slot + 1)) AS slot"
        ).distinct()
        existing_df = lookup_join(
            self.stored("requests", BatchKeys(lookup_keys_df, "slot")),
            lookup_keys_df,
            "passenger_id",
            "slot",
            how="left_semi",
        )
        events_df = union_all(
            [new_df.selectExpr("*", "true AS is_new"), existing_df]
        ).selectExpr("*", "kind = 'book' AS books")
        search_sql = "if(books OR passenger_id IS NULL, NULL, struct(request_seq, requested_at, is_new))"
        in_window = (
            f"requested_at <= last_search.requested_at + {interval(CONVERSION_WINDOW)}"
        )
        conversions_df = (
            with_running_aggregates(
                events_df,
                ["passenger_id"],
                ["requested_at", "books", "request_seq"],
                {"last_search": preceding.nearest(search_sql)},
            )
            .selectExpr("*", f"if({in_window}, last_search, NULL) AS search")
            .where("books AND (is_new OR search.is_new)")
            .selectExpr(
                "request_seq",
                "passenger_id",
                "search.request_seq AS search_seq",
                f"{seconds_between('search.requested_at', 'requested_at')} AS wait_seconds",
            )
        )
        version.merge("conversions", conversions_df, key=["request_seq"])
        version.append("requests", new_df)
        version.append("seen_requests", new_df.select("request_seq"))

    def result(self) -> DataFrame:
        return self.store.read("conversions")
