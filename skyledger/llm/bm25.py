"""One shard of a BM25 inverted index whose terms are token ids."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from skyledger.llm.workers import (
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
)

# Standard BM25 defaults for k1 and b.
K1 = 1.2
B = 0.75

# Weights are quantised to this step so sums are exact in any order and identical documents tie in every shard.
_WEIGHT_STEP = 2.0**-24

# A term shared by more than this fraction of query-document pairs is cheaper to score by matrix multiplication.
_DENSE_TERM_FRACTION = 1 / 400
_MAX_DENSE_TERMS = 1536
_POSTINGS_BATCH_SIZE = 2**18

# Cluster on the most frequent terms, splitting while the principal axis explains this fraction of the variance.
_GROUPING_TERMS = 512
_MIN_EXPLAINED_VARIANCE = 0.08


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide counts that make scores comparable across shards."""

    n_docs: int
    n_tokens: int
    document_frequencies: np.ndarray

    def weights(
        self, terms: np.ndarray, term_freqs: np.ndarray, doc_lengths: np.ndarray
    ) -> np.ndarray:
        """Compute the BM25 weights of `terms` from their term frequencies and document lengths."""
        doc_freqs = self.document_frequencies[terms]
        idf = np.log1p((self.n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = K1 * (1 - B + B * doc_lengths * (self.n_docs / self.n_tokens))
        weights = idf * term_freqs * (K1 + 1) / (term_freqs + length_norm)
        return (np.rint(weights / _WEIGHT_STEP) * _WEIGHT_STEP).astype(np.float32)


def term_counts(
    ids: np.ndarray, offsets: np.ndarray, n_terms: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of documents, terms and term frequencies, sorted by document and then term."""
    pairs = (offsets_to_row_indices(offsets) * n_terms + ids).astype(
        np.min_scalar_type(len(offsets) * n_terms)
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    return *np.divmod(pairs.astype(np.int64), n_terms), counts


def cluster_by_vocabulary(
    docs: Sequence[np.ndarray], min_size: int
) -> Iterator[np.ndarray]:
    """Cluster `docs`, each an array of distinct terms, and yield the document indices of each cluster.

    Clusters, such as the languages of a corpus, share few frequent terms, so scoring one against another needs
    only a narrow matrix product. Clustering affects the cost of a search, never its result.
    """
    terms = np.concatenate(docs)
    lengths = np.array([len(doc) for doc in docs])
    top_terms = np.argsort(-np.bincount(terms))[:_GROUPING_TERMS]
    features = np.zeros((len(docs), len(top_terms) + 1), np.float32)
    features[
        offsets_to_row_indices(lengths_to_offsets(lengths)),
        _build_term_lookup(top_terms).take(terms, mode="clip"),
    ] = np.repeat(lengths**-0.5, lengths)
    pending = [np.arange(len(docs))]
    while pending:
        cluster = pending.pop()
        split_mask = _split_on_principal_axis(features[cluster, :-1])
        if min_size <= split_mask.sum() <= len(cluster) - min_size:
            pending += [cluster[split_mask], cluster[~split_mask]]
        else:
            yield cluster


class Postings(NamedTuple):
    """Posting lists in CSR layout: the `docs` and `weights` for `terms[i]` begin at offset `starts[i]`."""

    terms: np.ndarray
    starts: np.ndarray
    docs: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, terms: Sequence[np.ndarray], weights: Sequence[np.ndarray]
    ) -> "Postings":
        """Build posting lists from each document's distinct `terms` and their `weights`."""
        docs = offsets_to_row_indices(
            lengths_to_offsets([len(doc_terms) for doc_terms in terms])
        ).astype(np.min_scalar_type(len(terms)))
        flat_terms = np.concatenate(terms)
        by_term = np.argsort(flat_terms, kind="stable")
        starts = run_offsets(flat_terms[by_term])
        return cls(
            flat_terms[by_term[starts[:-1]]],
            starts,
            docs[by_term],
            np.concatenate(weights)[by_term],
        )

    def only(self, doc_mask: np.ndarray) -> "Postings":
        """Filter the postings to the documents in `doc_mask` and renumber those documents."""
        indices = np.flatnonzero(doc_mask.take(self.docs))
        docs = (
            (doc_mask.cumsum() - 1)
            .astype(self.docs.dtype)
            .take(self.docs.take(indices))
        )
        return Postings(
            self.terms,
            np.searchsorted(indices, self.starts),
            docs,
            self.weights.take(indices),
        )

    def by_document(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the forward index: the terms in document order and each document's offset."""
        terms = np.repeat(self.terms, np.diff(self.starts))
        return terms[np.argsort(self.docs, kind="stable")], lengths_to_offsets(
            np.bincount(self.docs)
        )

    def scores(
        self, blocks: Sequence[Sequence[np.ndarray]], n_docs: int
    ) -> Iterator["Scores"]:
        """Yield the scores for each query block. A query lists the distinct terms of a document from any shard."""
        term_lookup = _build_term_lookup(self.terms)
        doc_freqs = np.append(np.diff(self.starts), 0)
        block_slots = [
            term_lookup.take(np.concatenate(block), mode="clip") for block in blocks
        ]
        pair_fractions = np.array(
            [
                np.bincount(slots, minlength=len(doc_freqs)) / len(block)
                for block, slots in zip(blocks, block_slots)
            ]
        )
        pair_fractions *= doc_freqs / n_docs
        dense_masks = pair_fractions > _DENSE_TERM_FRACTION
        dense_masks[:, np.argsort(-pair_fractions.max(0))[_MAX_DENSE_TERMS:]] = False
        any_dense = dense_masks.any(0)
        matrix = np.zeros((any_dense.sum() + 1, n_docs), np.float32)
        cells = np.repeat(_mask_to_positions(any_dense) * n_docs, doc_freqs)
        cells += self.docs
        matrix.ravel()[cells] = self.weights
        for block, slots, is_dense in zip(blocks, block_slots, dense_masks):
            # Copying most rows of the matrix takes longer than multiplying by all of them.
            is_dense, rows = (
                (any_dense, ...)
                if is_dense.sum() > 0.75 * any_dense.sum()
                else (is_dense, is_dense[any_dense])
            )
            query_indices = offsets_to_row_indices(
                lengths_to_offsets([len(query) for query in block])
            )
            query_matrix = np.zeros((len(block), is_dense.sum() + 1), np.float32)
            query_matrix.ravel()[
                query_indices * query_matrix.shape[1]
                + _mask_to_positions(is_dense)[slots]
            ] = 1
            rare_indices = np.flatnonzero((~is_dense & (doc_freqs > 0))[slots])
            yield Scores(
                self,
                query_matrix[:, :-1],
                matrix[:-1][rows],
                query_indices[rare_indices],
                slots[rare_indices],
                max(map(len, block)),
            )


class Scores(NamedTuple):
    """Query-by-document scores: the query-term matrix `asks` times `matrix`, plus the rare terms' `postings`."""

    postings: Postings
    asks: np.ndarray
    matrix: np.ndarray
    rare_askers: np.ndarray
    rare_slots: np.ndarray
    longest_query: int

    def rough(self) -> np.ndarray:
        """Compute approximate scores for all query-document pairs in single precision."""
        scores = self.asks @ self.matrix
        for cells, weights in self._rare_postings(np.arange(len(self.rare_slots))):
            # An unpickled array has its own dtype instance, which makes `at` fall back to a much slower casting loop.
            np.add.at(scores.ravel(), cells, weights.view(scores.dtype))
        return scores

    def lowered(self, thresholds: np.ndarray) -> np.ndarray:
        """Return lower bounds on the `rough` scores of documents that meet the exact or approximate `thresholds`."""
        # Weights are non-negative, so each addition has a rounding error of at most 2 ** -24 of the sum in both scores.
        return (
            thresholds - np.abs(thresholds) * (self.longest_query * 2.0**-22)
        ).astype(np.float32)

    def exact(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, document and exact score of each cell selected by `mask`, in row-major order."""
        flat_indices = np.flatnonzero(mask)
        row_mask = mask.any(1)
        doc_mask = mask.any(0)
        rows, docs = np.divmod(flat_indices, len(doc_mask))
        product = self.asks[row_mask].astype(float) @ self.matrix.compress(
            doc_mask, 1
        ).astype(float)
        scores = product[
            _mask_to_positions(row_mask)[rows], _mask_to_positions(doc_mask)[docs]
        ]
        for cells, weights in self._rare_postings(
            np.flatnonzero(row_mask[self.rare_askers])
        ):
            selected = np.flatnonzero(mask.take(cells))
            scores += np.bincount(
                np.searchsorted(flat_indices, cells[selected]),
                weights[selected],
                len(flat_indices),
            )
        return rows, docs, scores

    def _rare_postings(
        self, rare_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of flat score indices and weights for the rare terms at `rare_indices`."""
        starts = self.postings.starts
        doc_freqs = np.diff(self.postings.starts)[self.rare_slots]
        for batch in np.array_split(
            rare_indices, doc_freqs[rare_indices].sum() // _POSTINGS_BATCH_SIZE + 1
        ):
            postings = _gather_postings(starts, self.rare_slots[batch])
            cells = np.repeat(
                self.rare_askers[batch] * self.matrix.shape[1], doc_freqs[batch]
            )
            cells += self.postings.docs.take(postings)
            yield cells, self.postings.weights.take(postings)


class Index:
    """Inverted index that scores the `unused` documents, using all terms of any shard document as the query."""

    def __init__(
        self, ids: np.ndarray, offsets: np.ndarray, statistics: CorpusStatistics
    ):
        docs, terms, counts = term_counts(
            ids, offsets, len(statistics.document_frequencies)
        )
        self.unused = np.ones(len(offsets) - 1, bool)
        self._queries = np.split(
            terms, np.searchsorted(docs, np.arange(1, len(self.unused)))
        )
        self._n_terms = terms.max() + 1
        by_term = np.argsort(terms.astype(ids.dtype), kind="stable")
        weights = statistics.weights(terms, counts, np.diff(offsets)[docs])
        self._terms = terms[by_term]
        self._docs = docs[by_term]
        self._weights = weights[by_term]
        self._drop_used_postings()

    def scores(self, query_doc: int) -> np.ndarray:
        """Score each document against `query_doc`. Used documents score negative infinity."""
        if np.count_nonzero(self.unused) < 0.8 * self._n_listed:
            self._drop_used_postings()
        postings = _gather_postings(self._starts, self._queries[query_doc])
        scores = np.bincount(
            self._docs[postings], self._weights[postings], len(self.unused)
        )
        return np.where(self.unused, scores, -np.inf)

    def _drop_used_postings(self) -> None:
        indices = np.flatnonzero(self.unused[self._docs])
        self._terms, self._docs, self._weights = (
            self._terms[indices],
            self._docs[indices],
            self._weights[indices],
        )
        self._starts = lengths_to_offsets(
            np.bincount(self._terms, minlength=self._n_terms)
        )
        self._n_listed = np.count_nonzero(self.unused)


def _gather_postings(starts: np.ndarray, terms: np.ndarray) -> np.ndarray:
    term_starts = starts[terms]
    lengths = starts[terms + 1] - term_starts
    postings = np.repeat(term_starts - lengths_to_offsets(lengths)[:-1], lengths)
    postings += np.arange(len(postings))
    return postings


def _mask_to_positions(mask: np.ndarray) -> np.ndarray:
    """Map each true entry to its index among the true entries. False entries map to one past the last index."""
    return np.where(mask, mask.cumsum() - 1, mask.sum())


def _build_term_lookup(terms: np.ndarray) -> np.ndarray:
    """Build a lookup from term id to index in `terms`. All other entries, including the last, are `len(terms)`."""
    lookup = np.full(int(terms.max()) + 2, len(terms))
    lookup[terms] = np.arange(len(terms))
    return lookup


def _split_on_principal_axis(points: np.ndarray) -> np.ndarray:
    """Return a mask that splits the points along their principal axis, all false if its explained variance is low."""
    points = points - points.mean(0)
    projections = points @ points[0]
    for _ in range(8):
        axis = projections @ points
        projections = points @ (axis / (np.linalg.norm(axis) or 1))
    split_mask = (projections > 0) & (
        projections @ projections > _MIN_EXPLAINED_VARIANCE * np.vdot(points, points)
    )
    for _ in range(3):
        if split_mask.any() and not split_mask.all():
            split_mask = (
                projections
                > (projections[split_mask].mean() + projections[~split_mask].mean()) / 2
            )
    return split_mask
