"""Store a corpus as entropy-coded token ids, in files that can be decoded in parallel.

The output folder contains two tables. `frequencies` is the frequency table shared by all blocks. Each row of
`blocks` covers consecutive whole documents in `doc_id` order and holds their ids and lengths, the block's token
offset in the corpus (`start`), and the compressed data (`block`). See `rans` for the binary format.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import rans
from skyledger.llm.corpus import one_row_per_id, select_texts, with_prefix_sums
from skyledger.llm.tokens import Vocabulary
from skyledger.llm.workers import (
    LARGE_ROW_WRITE_OPTIONS,
    Batches,
    with_worker_session,
    lengths_to_offsets,
    pack_binary_column,
    sum_count_vectors,
    unpack_binary_column,
)
from skyledger.plans.joins import with_join_hint
from skyledger.plans.scratch import materialize, scratch_scope
from skyledger.sources.store import Store

_BLOCK_INDEX_SCHEMA = "first_doc_id bigint, last_doc_id bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>"
_BLOCK_SCHEMA = f"{_BLOCK_INDEX_SCHEMA}, start bigint, block binary"


def write_token_files(
    docs: DataFrame,
    output: str | None = None,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    block_tokens: int = 2**20,
) -> str:
    """Tokenize the documents, write blocks of about `block_tokens` tokens, and return the output folder.

    `end_id` is appended to every document, so a null or empty text encodes to `end_id` alone. Documents are never
    split, so a long one produces an oversized block. Rows with a null id are dropped, and the rest are deduplicated
    by id, keeping the maximum text. Other columns are ignored. Empty input produces files with no blocks.
    """
    spark = docs.sparkSession
    store = Store(spark, output)
    vocabulary = Vocabulary.load(spark, tokenizer_file)
    sorted_docs = (
        with_worker_session(one_row_per_id(select_texts(docs)))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )

    def count_token_ids(batch: pa.RecordBatch) -> np.ndarray:
        return np.bincount(
            unpack_binary_column(batch["ids"], vocabulary.dtype)[0],
            minlength=vocabulary.size,
        )

    with scratch_scope(spark):
        build_blocks = partial(_build_raw_blocks, vocabulary, end_id, block_tokens)
        raw_blocks = materialize(
            sorted_docs.mapInArrow(build_blocks, f"{_BLOCK_INDEX_SCHEMA}, ids binary"),
            **LARGE_ROW_WRITE_OPTIONS,
        )
        table = rans.FrequencyTable.of_counts(
            sum_count_vectors(
                raw_blocks.select("ids"), vocabulary.size, count_token_ids
            )
        )
        block_offsets = with_prefix_sums(
            raw_blocks.select("first_doc_id", "n_tokens"),
            ["first_doc_id"],
            {"start": "n_tokens"},
        )
        blocks_with_offsets = raw_blocks.join(
            with_join_hint(block_offsets.drop("n_tokens"), raw_blocks.count()),
            "first_doc_id",
        )
        blocks = blocks_with_offsets.mapInArrow(
            partial(_compress_blocks, table, vocabulary.dtype), _BLOCK_SCHEMA
        )
        frequencies = pa.table(
            {
                "id": np.arange(vocabulary.size),
                "frequency": table.frequencies.astype(np.int64),
            }
        )
        with store.new_version() as version:
            version.write("frequencies", spark.createDataFrame(frequencies).coalesce(1))
            version.write_files(
                "blocks",
                blocks.write.options(
                    **LARGE_ROW_WRITE_OPTIONS | {"compression": "none"}
                ).parquet,
            )
    return store.root


def read_token_files(
    spark: SparkSession,
    folder: str,
    first_doc_id: int = -(2**63),
    last_doc_id: int = 2**63 - 1,
) -> DataFrame:
    """Read the documents in an inclusive id range.

    Returns `doc_id`, `start`, `n_tokens` and `ids` (packed little-endian 32-bit integers). Only the blocks and
    segments containing the requested documents are decoded. The job fails if any of them is corrupt.
    """
    store = Store(spark, folder)
    table = rans.FrequencyTable(
        store.read("frequencies").toArrow().sort_by("id")["frequency"].to_numpy()
    )
    blocks = with_worker_session(
        spark.read.schema(_BLOCK_SCHEMA).parquet(store.folder("blocks"))
    )
    return blocks.where(
        f"last_doc_id >= {first_doc_id:d} AND first_doc_id <= {last_doc_id:d}"
    ).mapInArrow(
        partial(_decode_documents, table, first_doc_id, last_doc_id),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _build_raw_blocks(
    vocabulary: Vocabulary, end_id: int, block_tokens: int, batches: Batches
) -> Batches:
    buffered_docs: dict[int, np.ndarray] = {}
    token_count = 0
    for doc_id, ids in _tokenize_documents(vocabulary, end_id, batches):
        if buffered_docs and token_count + len(ids) > block_tokens:
            yield _build_raw_block(buffered_docs)
            buffered_docs, token_count = {}, 0
        buffered_docs[doc_id] = ids
        token_count += len(ids)
    if buffered_docs:
        yield _build_raw_block(buffered_docs)


def _tokenize_documents(
    vocabulary: Vocabulary, end_id: int, batches: Batches
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        ids, offsets = vocabulary.encode(batch["text"], end_id)
        yield from zip(batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1]))


def _build_raw_block(documents: dict[int, np.ndarray]) -> pa.RecordBatch:
    ids = np.concatenate(list(documents.values()))
    row = {
        "first_doc_id": min(documents),
        "last_doc_id": max(documents),
        "n_tokens": len(ids),
        "doc_ids": list(documents),
        "lengths": list(map(len, documents.values())),
        "ids": ids.tobytes(),
    }
    return pa.RecordBatch.from_pylist([row])


def _compress_blocks(
    table: rans.FrequencyTable, dtype: np.dtype, batches: Batches
) -> Batches:
    for batch in batches:
        blocks = [
            rans.encode(np.frombuffer(ids.as_buffer(), dtype), table)
            for ids in batch["ids"]
        ]
        yield batch.drop_columns("ids").append_column(
            "block", pa.array(blocks, pa.binary())
        )


def _decode_documents(
    table: rans.FrequencyTable, first_doc_id: int, last_doc_id: int, batches: Batches
) -> Batches:
    for batch in batches:
        for row in batch.to_pylist():
            doc_ids = np.array(row["doc_ids"])
            low = doc_ids.searchsorted(first_doc_id)
            high = doc_ids.searchsorted(last_doc_id, "right")
            offsets = lengths_to_offsets(row["lengths"])[low : high + 1]
            if low < high:
                ids = pack_binary_column(
                    rans.decode(row["block"], table, offsets[0], offsets[-1]),
                    offsets - offsets[0],
                )
                columns = [
                    doc_ids[low:high],
                    row["start"] + offsets[:-1],
                    np.diff(offsets),
                    ids,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
