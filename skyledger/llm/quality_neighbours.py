"""A k-nearest neighbours (k-NN) document quality classifier over latent semantic analysis (LSA) embeddings."""

import io
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, xxhash64

from skyledger.llm.corpus import one_row_per_id, select_texts
from skyledger.llm.words import Words, splitmix64_finalize
from skyledger.llm.workers import (
    Batches,
    with_worker_session,
    offsets_to_row_indices,
    pack_binary_column,
    sum_count_vectors,
    unpack_binary_column,
)
from skyledger.plans.sizes import repartition_if_small
from skyledger.sources.store import Store

# Feature dimensions: hashed words, hashed word shapes, and repetition histograms for words and bigrams.
_WORD_TERMS = 768
_SHAPE_TERMS = 224
_RECURRENCE_TERMS = 16
N_TERMS = _WORD_TERMS + _SHAPE_TERMS + 2 * _RECURRENCE_TERMS

_ROWS_PER_BLOCK = 128

# Votes are weighted by cosine similarity to this power, so a few close examples of a rare type outweigh many distant ones.
SIMILARITY_EXPONENT = 8

# Weight of the prior (the fraction of positive examples). It only matters when no neighbour is similar.
PRIOR_WEIGHT = 1e-6

_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[128:] = ord("a")


@dataclass(frozen=True)
class NeighbourVote:
    """A fitted k-NN model: IDF weights, LSA components, and L2-normalized example embeddings with their labels."""

    rarity: np.ndarray
    axes: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 8192,
        dimensions: int = 64,
    ) -> "NeighbourVote":
        """Fit IDF weights on all `docs`, and derive LSA components and examples from those with a `label` of 0 or 1.

        At most `max_examples` examples are sampled by hash. This bounds both the data collected to the driver (4 KB
        per example) and the later broadcast. Null labels are ignored, and multiple labels for an id are averaged.
        Examples with duplicate ids are deduplicated by keeping the maximum text.
        """
        texts = with_worker_session(repartition_if_small(select_texts(docs), "doc_id"))
        doc_frequencies = sum_count_vectors(
            texts.select("text"),
            N_TERMS,
            lambda batch: np.count_nonzero(term_counts(batch["text"]), axis=0),
        )
        idf = (1 + np.log((1 + docs.count()) / (1 + doc_frequencies))).astype(
            np.float32
        )
        mean_labels = (
            labels.dropna(subset=["doc_id", "label"])
            .groupBy("doc_id")
            .agg(expr("avg(double(label)) AS label"))
        )
        matched_labels = mean_labels.join(
            texts.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
            max_examples
        )
        labelled_docs = with_worker_session(one_row_per_id(select_texts(docs))).join(
            broadcast(sampled_labels), "doc_id"
        )
        features = labelled_docs.mapInArrow(
            _count_batch_terms, "doc_id bigint, label double, counts binary"
        )
        examples = features.toArrow().sort_by("doc_id")
        tfidf_matrix = _tf_idf(
            unpack_binary_column(examples["counts"], np.float32)[0].reshape(
                -1, N_TERMS
            ),
            idf,
        )
        eigenvalues, eigenvectors = np.linalg.eigh(
            (tfidf_matrix.T @ tfidf_matrix).astype(np.float64)
        )
        components = eigenvectors[:, eigenvalues > 1e-4][:, -dimensions:].astype(
            np.float32
        )
        return cls(
            idf,
            components,
            _l2_normalize(tfidf_matrix @ components),
            examples["label"].to_numpy(),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NeighbourVote":
        """Load the model that `save` wrote to `path`."""
        (row,) = Store(spark, path).read("model").collect()
        return cls(**np.load(io.BytesIO(row.arrays)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to `path` so it can be reused to score other corpora."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        Store(spark, path).publish(
            model=spark.createDataFrame(pa.table({"arrays": [buffer.getvalue()]}))
        )

    def score(self, docs: DataFrame, neighbours: int = 15) -> DataFrame:
        """Return `doc_id` and `score`, the mean label of the nearest examples weighted by a power of cosine similarity.

        Each row is scored independently on its full text, including rows with null or duplicate ids. All examples
        tied with the k-th neighbour are included. Null or empty texts get the mean label, and every score is 0.5 if
        the model has no examples. Other columns are ignored, and empty input yields an empty result.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batches(batches: Batches) -> Batches:
            for batch in filter(len, batches):
                vectors = broadcast_model.value.embed(batch["text"])
                blocks = np.split(
                    vectors, range(_ROWS_PER_BLOCK, len(vectors), _ROWS_PER_BLOCK)
                )
                scores = np.concatenate(
                    [broadcast_model.value.vote(block, neighbours) for block in blocks]
                )
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

        return with_worker_session(
            repartition_if_small(select_texts(docs), "doc_id")
        ).mapInArrow(score_batches, "doc_id bigint, score double")

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return L2-normalized LSA embeddings for a batch of texts."""
        return _l2_normalize(_tf_idf(term_counts(texts), self.rarity) @ self.axes)

    def vote(self, vectors: np.ndarray, neighbours: int) -> np.ndarray:
        """Score a block of unit vectors by weighted k-NN vote, using brute-force cosine similarity to every example."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        similarities = vectors @ self.examples.T
        kth = max(len(self.labels) - neighbours, 0)
        row_idx, neighbour_idx = np.nonzero(
            similarities >= np.partition(similarities, kth)[:, kth, None].clip(min=1e-6)
        )
        weights = (
            similarities[row_idx, neighbour_idx].astype(np.float64)
            ** SIMILARITY_EXPONENT
        )
        positive_weight = (
            np.bincount(row_idx, weights * self.labels[neighbour_idx], len(vectors))
            + PRIOR_WEIGHT * self.labels.mean()
        )
        return (
            positive_weight
            / (np.bincount(row_idx, weights, len(vectors)) + PRIOR_WEIGHT)
        ).round(6)


def term_counts(texts: pa.Array) -> np.ndarray:
    """Return `N_TERMS` counts per text. A word's shape is the character classes of its first and last two bytes."""
    words = Words.of(texts)
    word_row_idx = offsets_to_row_indices(words.offsets)

    def build_count_matrix(
        row_idx: np.ndarray,
        terms: np.ndarray,
        n_features: int,
        weights: np.ndarray | None = None,
    ) -> np.ndarray:
        flat_idx = row_idx.astype(np.int64) * n_features + (terms % n_features).astype(
            np.int64
        )
        return (
            np.bincount(flat_idx, weights, len(texts) * n_features)
            .reshape(-1, n_features)
            .astype(np.float32)
        )

    def build_repetition_histogram(
        hashes: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        keys, counts = np.unique(
            row_idx.astype(np.uint64) << 44 | hashes >> 20, return_counts=True
        )
        log2_bins = np.minimum(np.log2(counts).astype(int), _RECURRENCE_TERMS - 1)
        return build_count_matrix(keys >> 44, log2_bins, _RECURRENCE_TERMS, counts)

    first, next_to_last, last = (
        _BYTE_CLASSES[words.data[byte_idx]]
        for byte_idx in (
            words.starts,
            np.maximum(words.ends - 2, words.starts),
            words.ends - 1,
        )
    )
    return np.hstack(
        [
            build_count_matrix(word_row_idx, words.hashes, _WORD_TERMS),
            build_count_matrix(
                word_row_idx,
                splitmix64_finalize(first << 16 | next_to_last << 8 | last),
                _SHAPE_TERMS,
            ),
            build_repetition_histogram(words.hashes, word_row_idx),
            build_repetition_histogram(*words.shingles(2))
            * (np.diff(words.offsets) > 0)[:, None],
        ]
    )


def _count_batch_terms(batches: Batches) -> Batches:
    for batch in filter(len, batches):
        counts = pack_binary_column(
            term_counts(batch["text"]), np.arange(len(batch) + 1) * N_TERMS
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "label": batch["label"], "counts": counts}
        )


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _l2_normalize(np.sqrt(counts) * idf)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1e-12)
