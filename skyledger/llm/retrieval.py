"""Exact top-k BM25 search for unused neighbours of seed documents across the whole corpus.

Each document has a `key` from `monotonically_increasing_id`, an `identity` shared by duplicates, a `digest` of
its `ids`, and `n_tokens`. A search assigns zero-based row numbers; the caller clears used ones in the `unused` mask.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import desc, monotonically_increasing_id, shiftright

from skyledger.llm import bm25
from skyledger.llm.workers import (
    Batches,
    with_worker_session,
    freeze_heap,
    lengths_to_offsets,
    pack_binary_column,
    run_offsets,
    unpack_binary_column,
)

TIE_BREAK_COLUMNS = ("identity", "digest", "key")

# Lower than any BM25 score, so duplicates rank after all other documents.
DUPLICATE_SCORE = -1

# Prune a shard to its candidate documents before scoring if they make up less than this fraction of it.
_PRUNE_THRESHOLD = 0.85

# Rebuild the index without used documents once the unused fraction falls below this threshold.
_REBUILD_THRESHOLD = 0.8
_QUERY_BATCH_SIZE = 512
_MAX_TASK_TOKENS = 2**28
_MERGE_FAN_IN = 16

# (postings, documents) limits for a segment, which a task splits into shards in one pass, and for a shard.
_SEGMENT_SIZE = (2**22, 2**14)
_SHARD_SIZE = (2**19, 2**11)

# Each (query group, document group) pair has a fixed overhead, so keep the number of groups small.
_MAX_GROUPS = 12
_MIN_GROUP_QUERIES = 100
_MIN_GROUP_DOCUMENTS = 128

_METADATA_COLUMNS = ("number", "identity", "digest", "n_tokens")
_WEIGHTED_SCHEMA = (
    "key bigint, number bigint, identity bigint, digest bigint, n_tokens bigint, "
    "ceiling double, terms binary, weights binary"
)
_HIT_DTYPE = np.dtype(
    [*((name, np.int64) for name in _METADATA_COLUMNS), ("score", float)]
)


class Query(NamedTuple):
    """A seed document's row number and the identities to treat as duplicates for it."""

    seed: int
    repeats: set[int]


class LocalSearch:
    """In-memory search over a corpus that fits in a single task."""

    def __init__(
        self, docs: pa.Table, dtype: np.dtype, statistics: bm25.CorpusStatistics
    ):
        self.docs = _sort_by_tie_breakers(docs)
        self._index = bm25.Index(
            *unpack_binary_column(self.docs["ids"], dtype), statistics
        )
        self._hits = build_hits(np.arange(len(self.docs)), self.docs)
        self.unused = self._index.unused

    def numbers(self, keys: pa.ChunkedArray) -> np.ndarray:
        return pc.index_in(keys, self.docs["key"]).to_numpy()

    def best(self, queries: Sequence[Query], depth: int) -> list[np.ndarray]:
        """Return the top `depth` unused documents for each query, in descending score order."""
        results = []
        for query in queries:
            scores = self._index.scores(query.seed)
            scores[
                self.unused & np.isin(self._hits["identity"], list(query.repeats))
            ] = DUPLICATE_SCORE
            top_indices = np.argsort(-scores, kind="stable")[:depth]
            top_indices = top_indices[self.unused[top_indices]]
            hits = self._hits[top_indices]
            hits["score"] = scores[top_indices]
            results.append(hits)
        return results


class ShardedSearch:
    """Distributed search that queries every shard and merges the top hits. The index is cached until `close`."""

    def __init__(
        self, docs: DataFrame, dtype: np.dtype, statistics: bm25.CorpusStatistics
    ):
        self._dtype = dtype
        self._context = docs.sparkSession.sparkContext
        partition_sizes = docs.groupBy(shiftright("key", 33)).count().toArrow()
        self._starts = lengths_to_offsets(
            np.bincount(partition_sizes[0].to_numpy(), partition_sizes[1].to_numpy())
        )
        n_cores = self._context.defaultParallelism
        self._n_tasks = n_cores * math.ceil(
            statistics.n_tokens / (n_cores * _MAX_TASK_TOKENS)
        )
        weighted = with_worker_session(docs).mapInArrow(
            partial(_compute_term_weights, dtype, statistics, self._starts),
            _WEIGHTED_SCHEMA,
        )
        repartitioned = weighted.repartition(self._n_tasks).sortWithinPartitions(
            *TIE_BREAK_COLUMNS
        )
        rows = repartitioned.withColumn("place", monotonically_increasing_id() % 2**33)
        rows = rows.sortWithinPartitions(desc("ceiling"), "place")
        # Use RDDs so the session does not plan a query for every search step and retain it in its history.
        self._index = rows.rdd.mapPartitions(partial(_build_shards, dtype)).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        self._term_lists = self._index.map(_term_lists).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        self._n_listed = statistics.n_docs
        self._earlier_unused: list[Broadcast] = []
        self.unused = np.ones(statistics.n_docs, bool)

    def numbers(self, keys: pa.ChunkedArray) -> np.ndarray:
        return _keys_to_row_numbers(self._starts, keys)

    def placed(self, docs: DataFrame, chains: Sequence[np.ndarray]) -> DataFrame:
        """Add each document's `chain` and global position (`place`). `chains` must hold each row number exactly once."""
        chain_offsets = lengths_to_offsets([len(chain) for chain in chains])
        positions = np.zeros(chain_offsets[-1], np.min_scalar_type(chain_offsets[-1]))
        for chain, offset in zip(chains, chain_offsets):
            positions[chain] = offset + np.arange(len(chain))
        assign_positions = partial(
            _assign_positions,
            self._starts,
            self._context.broadcast(positions),
            chain_offsets,
        )
        return with_worker_session(docs).mapInArrow(
            assign_positions,
            f"{docs.schema.toNullable().toDDL()}, chain bigint, place bigint",
        )

    def best(self, queries: Sequence[Query], depth: int) -> list[np.ndarray]:
        """Return the top `depth` unused documents for each query, in descending score order."""
        if np.count_nonzero(self.unused) < _REBUILD_THRESHOLD * self._n_listed:
            self._drop_used()
        requests = list(
            zip(self._terms(queries), (list(query.repeats) for query in queries))
        )
        # Documents are evenly partitioned, so a task rarely holds many more of a query's top hits than the average.
        mean_hits = depth / self._n_tasks
        results = self._search(
            requests,
            depth,
            min(math.ceil(mean_hits + 5 * math.sqrt(mean_hits) + 2), depth),
        )
        hits = results.hits()
        # If the per-task limit may have cut off a top hit, retry the query at full depth on every task.
        if retry_indices := np.flatnonzero(
            (results.last & np.isfinite(results.scores))[:, : depth - 1].any(1)
        ).tolist():
            for i, query_hits in zip(
                retry_indices,
                self._search([requests[i] for i in retry_indices], depth, depth).hits(),
            ):
                hits[i] = query_hits
        return hits

    def close(self) -> None:
        self._index.unpersist()
        self._term_lists.unpersist()
        while self._earlier_unused:
            self._earlier_unused.pop().destroy()

    def _terms(self, queries: Sequence[Query]) -> list[np.ndarray]:
        seeds = np.array([query.seed for query in queries])
        terms_by_seed = self._term_lists.flatMap(
            partial(_get_seed_terms, seeds)
        ).collectAsMap()
        return [
            np.frombuffer(terms_by_seed[query.seed], self._dtype) for query in queries
        ]

    def _search(
        self,
        requests: Sequence[tuple[np.ndarray, list[int]]],
        depth: int,
        task_depth: int,
    ) -> "_Found":
        terms, duplicate_identities = zip(*requests)
        groups = bm25.cluster_by_vocabulary(
            terms, max(_MIN_GROUP_QUERIES, len(terms) // _MAX_GROUPS)
        )
        query_batches = [
            batch
            for group in groups
            for batch in np.array_split(group, -(-len(group) // _QUERY_BATCH_SIZE))
        ]
        shared = self._context.broadcast(
            (terms, duplicate_identities, query_batches, np.packbits(self.unused))
        )
        tree_depth = max(math.ceil(math.log(self._n_tasks, _MERGE_FAN_IN)), 1)
        try:
            task_results = self._index.mapPartitions(
                partial(_search_shards, shared, task_depth)
            )
            return _take_top_k(
                task_results.treeReduce(partial(_merge_results, depth), tree_depth),
                depth,
            )
        finally:
            shared.destroy()

    def _drop_used(self) -> None:
        previous_index = self._index
        self._earlier_unused.append(self._context.broadcast(np.packbits(self.unused)))
        self._index = previous_index.flatMap(
            partial(_drop_used_documents, self._earlier_unused[-1])
        )
        try:
            self._index.persist(StorageLevel.MEMORY_AND_DISK_DESER).count()
        finally:
            previous_index.unpersist()
        self._n_listed = np.count_nonzero(self.unused)


class _Document(NamedTuple):
    """A document to index. `place` is its tie-break position; `ceiling` is an upper bound on its score for any query."""

    description: tuple[int, ...]
    place: int
    ceiling: float
    terms: np.ndarray
    weights: np.ndarray


class _Shard(NamedTuple):
    """Documents with similar vocabulary and weight. The scores in `hits` are per-document upper bounds."""

    hits: np.ndarray
    places: np.ndarray
    postings: bm25.Postings


class _Found(NamedTuple):
    """Search results with one row of `picks` (indices into `docs`) per query. Empty slots have non-finite `scores`.

    Many queries hit the same documents, so each document's metadata is stored once. `last` flags the lowest-ranked
    hit returned by each task. Any document that task did not return ranks below it.
    """

    docs: np.ndarray
    picks: np.ndarray
    scores: np.ndarray
    last: np.ndarray

    @classmethod
    def of(
        cls, docs: np.ndarray, picks: np.ndarray, scores: np.ndarray, last: np.ndarray
    ) -> "_Found":
        """Build a result that keeps only the `docs` referenced by `picks`."""
        selected = np.zeros(len(docs), bool)
        selected[picks] = True
        return cls(
            docs[selected],
            (selected.cumsum() - 1).astype(np.min_scalar_type(selected.sum()))[picks],
            scores,
            last,
        )

    def hits(self) -> list[np.ndarray]:
        hits = self.docs.take(self.picks)
        hits["score"] = self.scores
        return [
            query_hits[:count]
            for query_hits, count in zip(hits, np.isfinite(self.scores).sum(1))
        ]


def build_hits(row_numbers: np.ndarray, docs: pa.Table) -> np.ndarray:
    """Build a hit record for each document, with its `number`, `identity`, `digest`, `n_tokens` and a `score` of 0."""
    hits = np.zeros(len(docs), _HIT_DTYPE)
    for name in _METADATA_COLUMNS:
        hits[name] = row_numbers if name == "number" else docs[name].to_numpy()
    return hits


def _sort_by_tie_breakers(docs: pa.Table) -> pa.Table:
    return docs.sort_by([(column, "ascending") for column in TIE_BREAK_COLUMNS])


def _keys_to_row_numbers(
    starts: np.ndarray, keys: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Convert keys to global row numbers. The upper bits hold the partition id and the lower 33 the row offset."""
    partition_ids, row_offsets = np.divmod(keys.to_numpy(), 2**33)
    return starts[partition_ids] + row_offsets


def _is_set(bitmap: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return bitmap[indices // 8] & (128 >> indices % 8) > 0


def _assign_positions(
    starts: np.ndarray, places: Broadcast, bounds: np.ndarray, batches: Batches
) -> Batches:
    for batch in batches:
        positions = places.value[_keys_to_row_numbers(starts, batch["key"])].astype(
            np.int64
        )
        chain_ids = np.searchsorted(bounds, positions, "right") - 1
        yield batch.append_column("chain", pa.array(chain_ids)).append_column(
            "place", pa.array(positions)
        )


def _compute_term_weights(
    dtype: np.dtype,
    statistics: bm25.CorpusStatistics,
    starts: np.ndarray,
    batches: Batches,
) -> Batches:
    for batch in batches:
        ids, offsets = unpack_binary_column(batch["ids"], dtype)
        doc_indices, terms, counts = bm25.term_counts(
            ids, offsets, len(statistics.document_frequencies)
        )
        weights = statistics.weights(terms, counts, np.diff(offsets)[doc_indices])
        term_offsets = run_offsets(doc_indices)
        yield pa.record_batch(
            {
                "key": batch["key"],
                "number": _keys_to_row_numbers(starts, batch["key"]),
                **{name: batch[name] for name in _METADATA_COLUMNS[1:]},
                "ceiling": np.add.reduceat(weights, term_offsets[:-1], dtype=float),
                "terms": pack_binary_column(terms.astype(dtype), term_offsets),
                "weights": pack_binary_column(weights, term_offsets),
            }
        )


def _build_shards(dtype: np.dtype, rows: Iterable[Row]) -> Iterator[_Shard]:
    """Build a partition's shards, highest score upper bound first, so that early hits can prune later shards."""

    def parse_document(row: Row) -> _Document:
        terms = np.frombuffer(row["terms"], dtype)
        weights = np.frombuffer(row["weights"], np.float32)
        return _Document(
            tuple(row[name] for name in _METADATA_COLUMNS),
            row["place"],
            row["ceiling"],
            terms,
            weights,
        )

    for segment in _chunk_documents(map(parse_document, rows), *_SEGMENT_SIZE):
        shards = []
        min_size = max(_MIN_GROUP_DOCUMENTS, len(segment) // _MAX_GROUPS)
        for group in bm25.cluster_by_vocabulary(
            [doc.terms for doc in segment], min_size
        ):
            shards += _chunk_documents((segment[i] for i in group), *_SHARD_SIZE)
        for docs in sorted(shards, key=lambda docs: -docs[0].ceiling):
            hits = np.array(
                [(*doc.description, doc.ceiling) for doc in docs], _HIT_DTYPE
            )
            postings = bm25.Postings.of(
                [doc.terms for doc in docs], [doc.weights for doc in docs]
            )
            yield _Shard(hits, np.array([doc.place for doc in docs]), postings)


def _chunk_documents(
    docs: Iterable[_Document], max_postings: int, max_docs: int
) -> Iterator[list[_Document]]:
    chunk, n_postings = [], 0
    for doc in docs:
        chunk.append(doc)
        n_postings += len(doc.terms)
        if n_postings >= max_postings or len(chunk) == max_docs:
            yield chunk
            chunk, n_postings = [], 0
    if chunk:
        yield chunk


def _term_lists(shard: _Shard) -> tuple[np.ndarray, ...]:
    return shard.hits["number"].copy(), *shard.postings.by_document()


def _get_seed_terms(
    seeds: np.ndarray, term_lists: tuple[np.ndarray, ...]
) -> Iterator[tuple[int, bytes]]:
    freeze_heap()
    row_numbers, terms, offsets = term_lists
    for doc_index in np.flatnonzero(np.isin(row_numbers, seeds)):
        yield int(row_numbers[doc_index]), terms[
            offsets[doc_index] : offsets[doc_index + 1]
        ].tobytes()


def _drop_used_documents(unused: Broadcast, shard: _Shard) -> Iterator[_Shard]:
    is_unused = _is_set(unused.value, shard.hits["number"])
    if is_unused.all():
        yield shard
    elif is_unused.any():
        yield _Shard(
            shard.hits[is_unused],
            shard.places[is_unused],
            shard.postings.only(is_unused),
        )


def _search_shards(
    shared: Broadcast, depth: int, shards: Iterable[_Shard]
) -> Iterator[_Found]:
    """Yield the top `depth` hits for each query within this partition."""
    freeze_heap()
    terms, duplicate_identities, query_batches, unused = shared.value
    # Complex numbers sort by real part first, so score - 1j * position also breaks ties. Column 0 ranks lowest.
    top_k = np.full((len(terms), depth), complex(-np.inf))
    scanned_shards = []
    for hits, positions, postings in shards:
        eligible = _is_set(unused, hits["number"])
        if not eligible.any():
            continue
        can_improve = top_k[:, 0].real <= hits["score"][eligible].max()
        active_batches = [
            batch[can_improve[batch]]
            for batch in query_batches
            if can_improve[batch].any()
        ]
        if not active_batches:
            continue
        eligible &= hits["score"] >= top_k[:, 0].real.min()
        if eligible.mean() < _PRUNE_THRESHOLD:
            hits = hits[eligible]
            positions = positions[eligible]
            postings = postings.only(eligible)
            eligible = eligible[eligible]
        scanned_shards.append((hits, positions))
        identities = set(hits["identity"][eligible].tolist())
        all_scores = postings.scores(
            [
                [terms[query_index] for query_index in batch.tolist()]
                for batch in active_batches
            ],
            len(hits),
        )
        for batch, scores in zip(active_batches, all_scores):
            is_duplicate = np.zeros((len(batch), len(hits)), bool)
            for row, query_index in enumerate(batch.tolist()):
                if not identities.isdisjoint(duplicate_identities[query_index]):
                    is_duplicate[row] = np.isin(
                        hits["identity"], duplicate_identities[query_index]
                    )
            is_candidate = _candidate_mask(
                scores, top_k[batch, :1].real, depth, eligible, is_duplicate
            )
            if is_candidate.any():
                rows, doc_indices, exact_scores = scores.exact(is_candidate)
                exact_scores[is_duplicate[rows, doc_indices]] = DUPLICATE_SCORE
                updated_queries, rows = np.unique(batch[rows], return_inverse=True)
                top_k[updated_queries] = _update_top_k(
                    top_k[updated_queries],
                    rows,
                    exact_scores - 1j * positions[doc_indices],
                )
    if scanned_shards:
        hits, positions = map(np.concatenate, zip(*scanned_shards))
        index_by_position = np.zeros(positions.max() + 1, int)
        is_last = np.zeros(top_k.shape, bool)
        index_by_position[positions], is_last[:, 0] = np.arange(len(positions)), True
        yield _Found.of(
            hits, index_by_position[-top_k.imag.astype(int)], top_k.real.copy(), is_last
        )


def _candidate_mask(
    scores: bm25.Scores,
    thresholds: np.ndarray,
    depth: int,
    eligible: np.ndarray,
    is_duplicate: np.ndarray,
) -> np.ndarray:
    """Flag `eligible` documents that may meet a query's score threshold and rank in its top `depth` for this shard."""
    approx_scores = scores.rough()
    approx_scores[is_duplicate] = DUPLICATE_SCORE
    is_candidate = (approx_scores >= scores.lowered(thresholds)) & eligible
    if np.count_nonzero(is_candidate) > 2 * depth * len(thresholds):
        is_candidate &= approx_scores >= scores.lowered(
            np.partition(approx_scores.compress(eligible, 1), -depth)[:, [-depth]]
        )
    return is_candidate


def _update_top_k(
    top_k: np.ndarray, rows: np.ndarray, sort_keys: np.ndarray
) -> np.ndarray:
    """Merge new `sort_keys` into each query's `top_k`. `rows` gives each key's query row and must be ascending."""
    depth = top_k.shape[1]
    counts = np.bincount(rows, minlength=len(top_k))
    candidates = np.full((len(top_k), counts.max()), complex(-np.inf))
    candidates[rows, np.arange(len(rows)) - lengths_to_offsets(counts)[rows]] = (
        sort_keys
    )
    return np.partition(np.hstack([top_k, candidates]), -depth)[:, -depth:]


def _merge_results(depth: int, found: _Found, others: _Found) -> _Found:
    others = others._replace(picks=others.picks + np.uint32(len(found.docs)))
    merged = _Found(*map(np.hstack, zip(found, others)))
    return _take_top_k(merged, depth) if merged.picks.shape[1] > 4 * depth else merged


def _take_top_k(found: _Found, depth: int) -> _Found:
    docs, *columns = found
    tie_break_ranks = np.argsort(
        np.lexsort((docs["number"], docs["digest"], docs["identity"]))
    ).astype(found.picks.dtype)
    order = np.lexsort((tie_break_ranks[found.picks], -found.scores))[:, :depth]
    return _Found.of(
        docs, *(np.take_along_axis(column, order, 1) for column in columns)
    )
