"""Base class for streams: the file source, the exactly-once sink, and replay of a stored feed."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger import filesystem
from skyledger.plans.frames import bind_to_session
from skyledger.plans.pruning import BatchKeys
from skyledger.plans.scratch import materialize, scratch_scope
from skyledger.schema import FEEDS
from skyledger.sources.database import Database
from skyledger.sources.store import Store, Version


class TableStream(ABC):
    """A stream that consumes one feed and stores its state and results as tables in an output directory.

    Lookup tables are sorted by key, so a micro-batch reads roughly only the data for its own keys.
    An `ordered` stream fails if a new row has a lower sequence number than one it has already processed.
    """

    feed: str
    sequence: str
    ordered = False

    def __init__(self, db: Database, output: str | None = None):
        self.db = db
        self.store = Store(db.spark, output)

    @abstractmethod
    def create_tables(self, version: Version) -> None:
        """Initialize the stream's tables before the first micro-batch."""

    @abstractmethod
    def new_rows(self, batch_df: DataFrame) -> DataFrame:
        """Return the relevant rows of a micro-batch that have not been processed yet."""

    @abstractmethod
    def apply(self, df: DataFrame, version: Version) -> None:
        """Apply the output of `new_rows` to the stream's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stream's current result."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply any streaming transformations that run before `foreachBatch`."""
        return stream_df

    def start(
        self,
        input_dir: str,
        *,
        until_drained: bool = False,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Stream Parquet files from `input_dir`, resuming from the checkpoint in the output directory."""
        if not self.store.version:
            with self.store.new_version(base=self.db.origin) as version:
                self.create_tables(version)
        reader = self.db.spark.readStream.schema(FEEDS[self.feed]).option(
            "recursiveFileLookup", True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = (
            self.prepare(reader.parquet(input_dir))
            .writeStream.outputMode("update")
            .foreachBatch(self.process)
        )
        if until_drained:
            writer = writer.trigger(availableNow=True)
        return writer.option(
            "checkpointLocation", f"{self.store.root}/checkpoint"
        ).start()

    def catch_up(
        self, input_dir: str | None = None, num_deliveries: int = 2
    ) -> DataFrame:
        """Process all available files in `input_dir` and return the result.

        Without an input directory, replay the database's stored feed in order, split into `num_deliveries`
        deliveries with one streaming run each. An interrupted delivery is retried, which only adds duplicates.
        """
        if input_dir:
            self.start(input_dir, until_drained=True).awaitTermination()
            return self.result()
        input_dir = f"{self.store.root}/replay"
        feed_df = self.db[self.feed]
        min_seq, max_seq = feed_df.selectExpr(
            *(f"coalesce({agg}({self.sequence}), 0)" for agg in ("min", "max"))
        ).first()
        bounds = [
            min_seq + (max_seq - min_seq + 1) * index // num_deliveries
            for index in range(num_deliveries + 1)
        ]
        for index in range(num_deliveries):
            if not filesystem.exists(self.db.spark, f"{input_dir}/{index + 1}"):
                delivery_df = feed_df.where(
                    f"{self.sequence} BETWEEN {bounds[index]} AND {bounds[index + 1] - 1}"
                )
                delivery_df.write.parquet(f"{input_dir}/{index}", mode="append")
                self.start(input_dir, until_drained=True).awaitTermination()
        return self.result()

    def stored(self, table_name: str, keys: BatchKeys) -> DataFrame:
        """Read the current rows matching `keys` from one of the stream's sorted tables."""
        return self.store.read(
            table_name,
            lambda df: keys.pick(df, self.store.listings[table_name].sorted_by),
        )

    def unseen(self, df: DataFrame, processed_table: str) -> DataFrame:
        """Return the rows whose sequence number is not in `processed_table`."""
        if not self.store.listings[processed_table].additions:
            return df
        return df.join(
            self.stored(processed_table, BatchKeys(df, self.sequence)),
            self.sequence,
            "left_anti",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch idempotently, skipping the write if it is already committed."""
        last_committed_id = self.store.notes.get("batch_id", -1)
        if batch_id not in (last_committed_id, last_committed_id + 1):
            raise RuntimeError(
                f"The checkpoint and the tables in {self.store.root} don't belong together."
            )
        # Adaptive query execution is disabled in a stateful stream's session, so rebind to the caller's session.
        batch_df = bind_to_session(self.db.spark, batch_df)
        with scratch_scope(self.db.spark):
            # Consume the batch even if it is already committed, so that stateful operators save their state.
            new_df = materialize(self.new_rows(batch_df))
            if batch_id > last_committed_id:
                with self.store.new_version(keep=True) as version:
                    version.notes["batch_id"] = batch_id
                    if self.ordered:
                        self._advance(new_df, version)
                    self.apply(new_df, version)

    def _advance(self, df: DataFrame, version: Version) -> None:
        min_seq, max_seq = df.selectExpr(
            f"min({self.sequence})", f"max({self.sequence})"
        ).first()
        if min_seq is None:
            return
        high_water_mark = version.notes.get("highest_sequence", min_seq)
        if min_seq < high_water_mark:
            raise RuntimeError(
                f"{self.sequence} {min_seq} arrived out of order, after {high_water_mark} was decided."
            )
        version.notes["highest_sequence"] = max_seq
