"""Streaming exact deduplication, backed by on-disk state that covers every text seen so far.

The state maps each text digest to the id and locator (file and row index) of the first document with that
digest. It never expires and stores no text. When a digest recurs, both texts are fetched by their locators and
compared in full, so a hash collision cannot merge different texts.

Texts are compared after collapsing each run of whitespace to a single space. Null text is treated as empty, and
long texts are not truncated. Rows with a null `doc_id` are dropped. Identical rows count as ordinary duplicates,
so only one is kept. Other columns are never read, and empty input gives an empty result.
"""

from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from skyledger.functions import exprs
from skyledger.llm.corpus import collapse_whitespace, select_texts
from skyledger.plans.frames import bind_to_session
from skyledger.plans.joins import lookup_join, with_join_hint
from skyledger.plans.scratch import (
    materialize,
    materialize_result,
    new_scratch_folder,
    scratch_scope,
)
from skyledger.session import clone_session
from skyledger.sources.store import Store

_STATE = "spark.sql.streaming.stateStore"
_STATE_SETTINGS = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    # An executor has one state store per partition. Share one memory budget and disable disk preallocation.
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE}.rocksdb.allowFAllocate": "false",
}

# `other_text` is set only on a hash collision, when a text differs from the first text with the same digest.
_OCCURRENCE_SCHEMA = (
    "doc_id bigint, file string, file_row bigint, text_sha256 string, first_id bigint, is_first boolean, "
    "other_text string"
)

# Hash bucket of the file path, used for file pruning. There are few enough buckets to list in an IN filter.
_FILE_BUCKET = f"pmod(xxhash64(file), {2**17})"


class DuplicateStream:
    """Streams documents from Parquet files and records each occurrence in the `sightings` table.

    Input files must not be moved or deleted. Truncating the digest to `digest_chars` hex digits shrinks the
    state without affecting results.
    """

    def __init__(
        self, spark: SparkSession, output: str | None = None, digest_chars: int = 64
    ):
        self.spark = spark
        self.store = Store(spark, output)
        self._digest = f"unhex(left(text_sha256, {digest_chars:d}))"

    def start(
        self,
        inbox: str,
        *,
        until_drained: bool = False,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start streaming from `inbox`, a folder or single file, resuming from the checkpoint in the output folder."""
        if not self.store.version:
            with self.store.new_version() as version:
                version.declare("sightings", _OCCURRENCE_SCHEMA)
        reader = clone_session(self.spark, _STATE_SETTINGS).readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        incoming = _read_with_locators(reader, inbox).selectExpr(
            "* EXCEPT (text)", "sha2(text, 256) AS text_sha256"
        )
        incoming = incoming.withColumn("digest", expr(self._digest))
        # `seen_at` is the micro-batch timestamp, so later batches never replace the first occurrence.
        first_seen = (
            incoming.selectExpr(
                "digest",
                "struct(current_timestamp() AS seen_at, doc_id, file, file_row) AS first",
            )
            .groupBy("digest")
            .agg(expr("min(first) AS first"))
        )
        writer = incoming.unionByName(
            first_seen, allowMissingColumns=True
        ).writeStream.outputMode("update")
        if until_drained:
            writer = writer.trigger(availableNow=True)
        writer = writer.foreachBatch(partial(self._publish, inbox))
        return writer.option(
            "checkpointLocation", f"{self.store.root}/checkpoint"
        ).start()

    def catch_up(self, inbox: str, files_per_batch: int | None = None) -> DataFrame:
        """Process all pending files in `inbox` and return the result."""
        self.start(
            inbox, until_drained=True, files_per_batch=files_per_batch
        ).awaitTermination()
        return self.result()

    def result(self) -> DataFrame:
        """Return all documents so far. `keep_id` is the lowest id with the same text, regardless of arrival order."""
        occurrences = self.store.read("sightings").selectExpr(
            "struct(doc_id, file, file_row) AS member",
            "struct(text_sha256, first_id, other_text IS NULL, coalesce(other_text, '')) AS text_key",
        )
        groups = occurrences.groupBy("text_key").agg(
            *exprs("min(member) AS keeper", "count(*) AS group_size")
        )
        return lookup_join(
            occurrences, groups.where("group_size > 1"), "text_key"
        ).selectExpr(
            "member.doc_id",
            "coalesce(keeper, member).doc_id AS keep_id",
            "coalesce(group_size, 1) AS group_size",
            "coalesce(keeper, member) = member AS kept",
            "text_key.text_sha256",
        )

    def _publish(self, inbox: str, batch: DataFrame, batch_id: int) -> None:
        """Publish a micro-batch, which contains the incoming documents and the state entry for each digest."""
        last_batch_id = self.store.notes.get("batch_id", -1)
        if batch_id not in (last_batch_id, last_batch_id + 1):
            raise RuntimeError(
                f"The checkpoint and the tables in {self.store.root} don't belong together."
            )
        with scratch_scope(self.spark):
            # Consuming the batch commits the state, so materialize it even if it was already published.
            batch_df = materialize(bind_to_session(self.spark, batch))
            if batch_id > last_batch_id:
                first_seen = batch_df.where("first IS NOT NULL").select(
                    "digest", "first"
                )
                incoming = lookup_join(
                    batch_df.where("first IS NULL").drop("first"),
                    first_seen,
                    "digest",
                    how="inner",
                )
                is_first = expr("file = first.file AND file_row = first.file_row")
                occurrences = _verify_duplicates(
                    materialize(
                        incoming.drop("digest").withColumn("is_first", is_first)
                    ),
                    inbox,
                )
                with self.store.new_version(keep=True) as version:
                    version.notes["batch_id"] = batch_id
                    version.append("sightings", occurrences)


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Run `docs` through a new `DuplicateStream` and return its result."""
    spark = docs.sparkSession

    def run_stream() -> DataFrame:
        inbox = new_scratch_folder(spark)
        select_texts(docs).write.parquet(inbox)
        return DuplicateStream(spark, new_scratch_folder(spark)).catch_up(inbox)

    return materialize_result(spark, run_stream)


def _read_with_locators(
    reader: DataFrameReader | DataStreamReader, inbox: str
) -> DataFrame:
    """Read normalised texts with their locators. The path is passed as a glob so a stream can read a single file."""
    parent, slash, name = inbox.rstrip("/").rpartition("/")
    reader = reader.schema("doc_id bigint, text string").option(
        "recursiveFileLookup", True
    )
    text = collapse_whitespace("coalesce(text, '')")
    return (
        reader.parquet(f"{parent}{slash}{{{name}}}")
        .selectExpr(
            "doc_id",
            "_metadata.file_path AS file",
            "_metadata.row_index AS file_row",
            f"{text} AS text",
        )
        .where("doc_id IS NOT NULL")
    )


def _verify_duplicates(incoming: DataFrame, inbox: str) -> DataFrame:
    """Build occurrence rows, comparing each candidate duplicate's text with the first text for its digest."""
    candidates = incoming.where("NOT is_first").selectExpr(
        "*", "first.file AS first_file", "first.file_row AS first_row"
    )
    locators = candidates.selectExpr(
        "stack(2, file, file_row, first_file, first_row) AS (file, file_row)"
    ).distinct()
    texts = _fetch_texts(materialize(locators), inbox)
    first_texts = texts.selectExpr(
        "file AS first_file", "file_row AS first_row", "text AS first_text"
    )
    pairs = lookup_join(
        lookup_join(candidates, texts, "file", "file_row"),
        first_texts,
        "first_file",
        "first_row",
    )
    other_text = """CASE WHEN text = first_text THEN NULL WHEN text <> first_text THEN text
        ELSE raise_error('A document is no longer in ' || if(text IS NULL, file, first_file)) END AS other_text"""
    return (
        pairs.selectExpr(*incoming.columns, other_text)
        .unionByName(incoming.where("is_first"), allowMissingColumns=True)
        .selectExpr(
            "doc_id",
            "file",
            "file_row",
            "text_sha256",
            "first.doc_id AS first_id",
            "is_first",
            "other_text",
        )
    )


def _fetch_texts(locators: DataFrame, inbox: str) -> DataFrame:
    """Fetch the texts at `locators`, scanning only their files and any others in the same hash buckets."""
    bucket_counts = dict(locators.groupBy(expr(_FILE_BUCKET)).count().collect())
    buckets = ", ".join(map(str, [-1, *bucket_counts]))
    docs = _read_with_locators(locators.sparkSession.read, inbox).where(
        f"{_FILE_BUCKET} IN ({buckets})"
    )
    matched = docs.join(
        with_join_hint(locators, sum(bucket_counts.values()), max_rows=100_000),
        ["file", "file_row"],
        "left_semi",
    )
    return materialize(matched.drop("doc_id")).hint("merge")
