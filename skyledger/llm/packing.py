"""Pack documents into training sequences, grouping lexically similar documents by BM25 retrieval."""

from array import array
from contextlib import closing
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, monotonically_increasing_id, xxhash64

from skyledger.llm import bm25
from skyledger.llm.corpus import select_texts
from skyledger.llm.retrieval import (
    DUPLICATE_SCORE,
    TIE_BREAK_COLUMNS,
    LocalSearch,
    Query,
    ShardedSearch,
    build_hits,
)
from skyledger.llm.tokens import Vocabulary
from skyledger.llm.workers import (
    LARGE_ROW_WRITE_OPTIONS,
    Batches,
    with_worker_session,
    pack_binary_column,
    sum_count_vectors,
    unpack_binary_column,
)
from skyledger.plans.scratch import materialize
from skyledger.plans.sizes import repartition_if_small

# Initial seeds are selected from hash buckets. Rows are bucketed by id, unless any id has more rows than this.
_MAX_ROWS_PER_CHUNK = 16

# A corpus of up to this many tokens is searched in a single task, which avoids a job per step with the same result.
ONE_TASK_TOKENS = 2**22

# Maximum hits a seed may scan per step. Doubles while many seeds exhaust their hits, up to a budget across all seeds.
_INITIAL_SEARCH_DEPTH = 32
_HITS_PER_STEP = 2**19

# Each step prefetches this multiple of the most hits any seed needed in the previous step. The rest load on demand.
_FETCH_MARGIN = 3

_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    window: int = 2048,
    end_id: int = 1,
    shard_windows: int = 256,
) -> DataFrame:
    """Tokenize each text, append `end_id` and pack into sequences of `window` tokens. Return one row per piece.

    Each window is filled with its seed document's top unused BM25 neighbours from the whole corpus. The document
    that overflows is split, and its remainder seeds the next window. Each output shard is one such chain of about
    `shard_windows` sequences, so only its last sequence needs padding. Chains advance in lockstep: in each step, all
    seeds query the full index and then claim their hits in turn. The cost is quadratic in the corpus size.

    A piece holds `length` tokens of `doc_id` beginning at `start`, stored as little-endian 32-bit `ids` and placed at
    `offset` in sequence `sequence_id`. Sequence ids increase within a shard, with the shard number in the upper 32 bits.

    Null or empty texts encode to just `end_id`, and long texts span as many sequences as needed. Every row is packed,
    including those with null or duplicate ids; rows with the same id share a window only if nothing else is left.
    Score ties go to the lower id. Other columns are ignored, and empty input yields no pieces.
    """
    vocabulary = Vocabulary.load(docs.sparkSession, tokenizer_file)
    texts = select_texts(docs)
    has_skewed_ids = (
        not texts.groupBy("doc_id")
        .count()
        .where(f"count > {_MAX_ROWS_PER_CHUNK}")
        .isEmpty()
    )
    texts = texts.withColumn(
        "lot", xxhash64(monotonically_increasing_id() if has_skewed_ids else "doc_id")
    )
    tokenize = partial(_tokenize_batches, vocabulary, end_id)
    schema = "doc_id bigint, lot bigint, n_tokens bigint, ids binary"
    tokens = with_worker_session(repartition_if_small(texts, "lot")).mapInArrow(
        tokenize, schema
    )
    identity_expr = f"coalesce(doc_id, {2**63 - 1}) AS identity"
    tokens = tokens.selectExpr(
        "*",
        identity_expr,
        "xxhash64(ids) AS digest",
        "monotonically_increasing_id() AS key",
    )
    tokens = materialize(tokens, **LARGE_ROW_WRITE_OPTIONS)

    def count_doc_frequencies(batch: pa.RecordBatch) -> np.ndarray:
        _, terms, _ = bm25.term_counts(
            *unpack_binary_column(batch["ids"], vocabulary.dtype), vocabulary.size
        )
        return np.bincount(terms, minlength=vocabulary.size)

    doc_frequencies = sum_count_vectors(
        tokens.select("ids"), vocabulary.size, count_doc_frequencies
    )
    statistics = bm25.CorpusStatistics(
        *tokens.selectExpr("count(*)", "sum(n_tokens)").first(), doc_frequencies
    )
    n_tokens = statistics.n_tokens or 0
    dtype = vocabulary.dtype
    seeds = _select_initial_seeds(
        tokens, max(-(-n_tokens // (window * shard_windows)), 1)
    )
    if n_tokens <= ONE_TASK_TOKENS:
        single_group = tokens.withColumn("whole", lit(True)).groupBy("whole")
        return single_group.applyInArrow(
            lambda table: _pack_in_one_task(table, dtype, statistics, seeds, window),
            _PIECE_SCHEMA,
        )
    with closing(ShardedSearch(tokens, dtype, statistics)) as search:
        assigned_docs = search.placed(
            tokens.select("key", "doc_id", "ids"),
            _compute_packing_order(search, seeds, window),
        )
    return assigned_docs.groupBy("chain").applyInArrow(
        lambda table: _split_into_pieces(
            table.sort_by("place"), table["chain"][0].as_py(), dtype, window
        ),
        _PIECE_SCHEMA,
    )


def build_padded_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with little-endian 32-bit `ids` padded to `window` and the piece `offsets`."""
    padding_expr = f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', int({window:d} - n_tokens)))"
    return (
        pieces.groupBy("sequence_id")
        .agg(
            expr("sum(length) AS n_tokens"),
            expr("sort_array(collect_list(struct(offset, ids))) AS pieces"),
        )
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "pieces.offset AS offsets",
            f"aggregate(pieces.ids, X'', (whole, ids) -> whole || ids) || {padding_expr} AS ids",
        )
    )


def _tokenize_batches(vocabulary: Vocabulary, end_id: int, batches: Batches) -> Batches:
    for batch in batches:
        ids, offsets = vocabulary.encode(batch["text"], end_id)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lot": batch["lot"],
                "n_tokens": np.diff(offsets),
                "ids": pack_binary_column(ids, offsets),
            }
        )


def _select_initial_seeds(tokens: DataFrame, n_shards: int) -> pa.Table:
    """Return the document with the lowest id in each of `n_shards` hash buckets."""
    seed_agg = expr(f"min(struct({', '.join(TIE_BREAK_COLUMNS)}, n_tokens)) AS seed")
    seeds = tokens.groupBy(expr(f"pmod(lot, {n_shards:d}) AS shard")).agg(seed_agg)
    return seeds.select("shard", "seed.*").toArrow().sort_by("shard")


class _Chain:
    """Packing state for one shard. `numbers` holds its document indices in packing order."""

    def __init__(self, seed: np.void, window: int):
        self.numbers = array("q", [seed["number"]])
        self.n_tokens = int(seed["n_tokens"])
        self._window = window
        self.query = Query(int(seed["number"]), {int(seed["identity"])})

    def fill(
        self, hits: np.ndarray, unused: np.ndarray, *, with_repeats: bool = False
    ) -> bool:
        """Append unused `hits` in order and return whether the window filled. The hit that fills it is the next seed."""
        for hit in hits.compress(unused[hits["number"]]):
            doc_idx = int(hit["number"])
            identity = int(hit["identity"])
            n_tokens = int(hit["n_tokens"])
            if with_repeats or identity not in self.query.repeats:
                remaining_capacity = self._window - self.n_tokens % self._window
                unused[doc_idx] = False
                self.numbers.append(doc_idx)
                self.n_tokens += n_tokens
                if n_tokens >= remaining_capacity:
                    self.query = Query(doc_idx, {identity})
                    return True
                self.query.repeats.add(identity)
        return False


def _compute_packing_order(
    search: LocalSearch | ShardedSearch, seeds: pa.Table, window: int
) -> list[np.ndarray]:
    """Return each shard's document indices, greedily assigning every seed its best hits not yet used by any shard.

    The shortest chain goes first. A seed that exhausts its hits leaves its window unfilled and searches again.
    """
    seed_idx = search.numbers(seeds["key"])
    depth = _INITIAL_SEARCH_DEPTH
    max_hits_scanned = 0
    chains = [_Chain(seed, window) for seed in build_hits(seed_idx, seeds)]
    search.unused[seed_idx] = False
    while search.unused.any():
        sorted_chains = sorted(chains, key=lambda chain: chain.n_tokens)
        n_unfilled, max_hits_scanned = _extend_chains(
            search,
            sorted_chains,
            depth,
            min(max(_FETCH_MARGIN * max_hits_scanned, _INITIAL_SEARCH_DEPTH), depth),
        )
        if n_unfilled > len(chains) / 8 and 2 * depth * len(chains) <= _HITS_PER_STEP:
            depth *= 2
    return [np.asarray(chain.numbers) for chain in chains]


def _extend_chains(
    search: LocalSearch | ShardedSearch,
    chains: list[_Chain],
    depth: int,
    fetch_size: int,
) -> tuple[int, int]:
    """Extend each chain from its top `depth` hits, fetching only `fetch_size` hits until a chain needs more.

    Return the number of unfilled windows and the maximum number of hits scanned by any chain.
    """
    queries = [Query(chain.query.seed, set(chain.query.repeats)) for chain in chains]
    unused = search.unused.copy()
    results = search.best(queries, fetch_size)
    n_unfilled = 0
    max_hits_scanned = 0
    for i, chain in enumerate(chains):
        filled = chain.fill(results[i], unused)
        if not filled and len(results[i]) == fetch_size < depth:
            fetch_size, results[i:] = depth, search.best(queries[i:], depth)
            filled = chain.fill(results[i], unused)
        hits = results[i]
        if not filled and (len(hits) < depth or hits["score"][-1] == DUPLICATE_SCORE):
            filled = chain.fill(hits, unused, with_repeats=True)
        n_unfilled += not filled
        max_hits_scanned = max(
            max_hits_scanned,
            (
                int(np.argmax(hits["number"] == chain.query.seed)) + 1
                if filled
                else len(hits)
            ),
        )
    search.unused[:] = unused
    return n_unfilled, max_hits_scanned


def _pack_in_one_task(
    docs: pa.Table,
    dtype: np.dtype,
    statistics: bm25.CorpusStatistics,
    seeds: pa.Table,
    window: int,
) -> pa.Table:
    search = LocalSearch(docs, dtype, statistics)
    chains = enumerate(_compute_packing_order(search, seeds, window))
    return pa.concat_tables(
        _split_into_pieces(search.docs.take(chain), shard, dtype, window)
        for shard, chain in chains
    )


def _split_into_pieces(
    docs: pa.Table, shard: int, dtype: np.dtype, window: int
) -> pa.Table:
    ids, offsets = unpack_binary_column(docs["ids"], dtype)
    boundaries = np.union1d(offsets, np.arange(0, len(ids), window))
    doc_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    return pa.table(
        {
            "doc_id": docs["doc_id"].take(doc_idx).combine_chunks(),
            "start": boundaries[:-1] - offsets[doc_idx],
            "length": np.diff(boundaries),
            "doc_tokens": np.diff(offsets)[doc_idx],
            "sequence_id": (shard << 32) + boundaries[:-1] // window,
            "offset": boundaries[:-1] % window,
            "ids": pack_binary_column(ids.astype("<u4"), boundaries),
        }
    )
