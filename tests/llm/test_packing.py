"""Tests that sequence packing emits each token once, adds little padding, and groups lexically similar documents."""

import gc
import math
import pickle
import random
from collections import Counter, defaultdict, deque
from contextlib import closing
from functools import cache
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import bm25, packing, queries, retrieval, workers
from skyledger.llm.packing import pack_by_retrieval, build_padded_sequences
from skyledger.llm.workers import lengths_to_offsets
from skyledger.plans.scratch import materialize
from skyledger.plans.shipping import distribute_library
from tests.harness import assert_same_rows, create_dataframe, collect_rows
from tests.llm.corpora import (
    CORPORA,
    map_concurrently,
    prose,
    stored_rows,
    tokenize_texts,
)


def reassemble_documents(pieces: list[tuple], window_size: int = 2048) -> list[tuple]:
    """Rebuild (doc_id, token bytes) for each packed document, asserting that sequences have no gaps."""
    sequence_lengths, documents = Counter(), []
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (
            piece.offset == sequence_lengths[piece.sequence_id]
            and len(piece.ids) == 4 * piece.length > 0
        )
        sequence_lengths[piece.sequence_id] += piece.length
        doc_id, n_tokens, token_bytes = (
            documents.pop() if piece.start else (piece.doc_id, piece.doc_tokens, b"")
        )
        assert (doc_id, n_tokens, len(token_bytes)) == (
            piece.doc_id,
            piece.doc_tokens,
            4 * piece.start,
        )
        documents.append((doc_id, n_tokens, token_bytes + piece.ids))
    assert max(sequence_lengths.values(), default=0) <= window_size and all(
        4 * n_tokens == len(token_bytes) for _, n_tokens, token_bytes in documents
    )
    return [(doc_id, token_bytes) for doc_id, _, token_bytes in documents]


def encode_documents(rows: list[tuple]) -> list[tuple]:
    return [
        (row[0], np.array(ids, "<u4").tobytes())
        for row, ids in zip(rows, tokenize_texts([row[1] for row in rows], 1))
    ]


def count_misplaced_documents(pieces: list[tuple], window_size: int) -> int:
    """Replay each shard while its next document is its seed's top BM25 match, and count the documents left over.

    The top match is found by scoring every unused document in the corpus. Document IDs must be unique.
    """
    term_counts = {
        doc_id: Counter(np.frombuffer(token_bytes, "<u4").tolist())
        for doc_id, token_bytes in reassemble_documents(pieces, window_size)
    }
    doc_indices, postings = {
        doc_id: doc_index for doc_index, doc_id in enumerate(term_counts)
    }, defaultdict(list)
    mean_length = sum(counts.total() for counts in term_counts.values()) / len(
        term_counts
    )
    for doc_index, counts in enumerate(term_counts.values()):
        length_norm = 1.2 * (0.25 + 0.75 * counts.total() / mean_length)
        for term, count in counts.items():
            postings[term].append((doc_index, 2.2 * count / (count + length_norm)))
    postings = {
        term: tuple(map(np.array, zip(*pairs))) for term, pairs in postings.items()
    }

    @cache
    def compute_scores(seed: int) -> np.ndarray:
        scores = np.zeros(len(term_counts))
        for indices, weights in map(postings.get, term_counts[seed]):
            scores[indices] += (
                math.log(
                    1 + (len(term_counts) - len(indices) + 0.5) / (len(indices) + 0.5)
                )
                * weights
            )
        return scores

    selections = defaultdict(deque)
    seeds = {}
    unused_mask = np.zeros(len(term_counts), bool)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        shard = piece.sequence_id >> 32
        if shard in seeds and not piece.start:
            selections[shard].append((seeds[shard], doc_indices[piece.doc_id]))
            unused_mask[doc_indices[piece.doc_id]] = True
        if shard not in seeds or piece.offset + piece.length == window_size:
            seeds[shard] = piece.doc_id

    def is_top_match(seed: int, doc_index: int) -> bool:
        return compute_scores(seed)[doc_index] == pytest.approx(
            compute_scores(seed)[unused_mask].max(), rel=1e-6, abs=1e-6
        )

    while ready_chains := [
        chain for chain in selections.values() if chain and is_top_match(*chain[0])
    ]:
        unused_mask[[chain.popleft()[1] for chain in ready_chains]] = False
    return np.count_nonzero(unused_mask)


@pytest.fixture(scope="module")
def pieces(spark, corpora):
    return map_concurrently(
        corpora,
        lambda corpus_dir: collect_rows(
            pack_by_retrieval(queries.read_table(spark, corpus_dir))
        ),
    )


@pytest.mark.parametrize("name", CORPORA)
def test_packing_preserves_all_document_tokens(pieces, corpora, name):
    assert_same_rows(
        reassemble_documents(pieces[name]), encode_documents(stored_rows(corpora[name]))
    )


def test_padding_stays_below_one_percent(pieces):
    sequence_ids = {piece.sequence_id for piece in pieces["sample"]}
    assert sum(piece.length for piece in pieces["sample"]) > 0.99 * 2048 * len(
        sequence_ids
    )


def test_windows_group_by_topic_and_separate_duplicates(spark):
    topics = [
        "cat dog horse sheep goat mouse",
        "red blue green black white brown",
        "one two three four five six",
    ]
    rng = random.Random(1)
    rows = [
        (doc_id, " " + " ".join(rng.choices(topics[doc_id % 3].split(), k=15)))
        for doc_id in range(48)
    ]
    packed_df = pack_by_retrieval(
        create_dataframe(spark, "doc_id bigint, text string", rows * 2), window=64
    )
    windows = defaultdict(list)
    for piece in collect_rows(packed_df):
        windows[piece.sequence_id].append(piece.doc_id)
    assert sum(
        len({doc_id % 3 for doc_id in doc_ids}) == 1 for doc_ids in windows.values()
    ) >= 0.8 * len(windows)
    assert all(
        len(set(doc_ids)) == len(doc_ids) for _, doc_ids in sorted(windows.items())[:-1]
    )


def test_identical_rows_are_distributed_across_shards_and_sequences_are_padded(spark):
    rows = [(None, "all the same text")] * 600
    packed_df = pack_by_retrieval(
        create_dataframe(spark, "doc_id bigint, text string", rows),
        window=32,
        shard_windows=8,
    )
    assert_same_rows(
        reassemble_documents(collect_rows(packed_df), 32), encode_documents(rows)
    )
    sequences = collect_rows(build_padded_sequences(packed_df, 32, pad_id=258))
    assert len({row.sequence_id >> 32 for row in sequences}) > 8
    assert all(
        row.ids[4 * row.n_tokens :] == b"\2\1\0\0" * (32 - row.n_tokens)
        for row in sequences
    )


def test_each_seed_selects_top_unused_matches_across_shards(spark):
    docs_df = create_dataframe(
        spark,
        "doc_id bigint, text string",
        [(n, prose(n, 5 + n % 40)) for n in range(300)],
    )
    packed_rows = collect_rows(pack_by_retrieval(docs_df, window=128, shard_windows=4))
    assert len({piece.sequence_id >> 32 for piece in packed_rows}) > 10
    assert count_misplaced_documents(packed_rows, 128) == 0


def test_distributed_packing_matches_single_task_when_seeds_exhaust_hits(
    spark, monkeypatch
):
    rows = [(n, prose(n, 5 + n % 40)) for n in range(100)]
    rows += (
        rows[:20]
        + [(n, "all the same text") for n in range(-100, 0)]
        + [(None, None), (None, prose(7, 300))]
    )
    docs_df = create_dataframe(spark, "doc_id bigint, text string", rows).repartition(5)
    single_task_rows = collect_rows(
        pack_by_retrieval(docs_df, window=128, shard_windows=4)
    )
    monkeypatch.setattr(packing, "ONE_TASK_TOKENS", 0)
    distributed_rows = collect_rows(
        pack_by_retrieval(docs_df, window=128, shard_windows=4)
    )
    assert_same_rows(
        reassemble_documents(distributed_rows, 128),
        encode_documents([(doc_id, text or "") for doc_id, text in rows]),
    )
    assert_same_rows(distributed_rows, single_task_rows)


def test_search_step_runs_two_jobs_and_index_is_unpersisted(spark, monkeypatch):
    sc = spark.sparkContext
    original_best = retrieval.ShardedSearch.best
    job_groups = []

    def search_in_job_group(search, *args):
        job_groups.append(f"packing step {len(job_groups)}")
        sc.setLocalProperty("spark.jobGroup.id", job_groups[-1])
        try:
            return original_best(search, *args)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)

    monkeypatch.setattr(packing, "ONE_TASK_TOKENS", 0)
    monkeypatch.setattr(retrieval.ShardedSearch, "best", search_in_job_group)
    cached_rdds_before = set(sc._jsc.getPersistentRDDs())
    docs_df = create_dataframe(
        spark,
        "doc_id bigint, text string",
        [(n, prose(n, 5 + n % 40)) for n in range(100)],
    )
    assert (
        count_misplaced_documents(
            collect_rows(
                pack_by_retrieval(docs_df.repartition(5), window=128, shard_windows=10)
            ),
            128,
        )
        == 0
    )
    assert (
        min(
            len(sc.statusTracker().getJobIdsForGroup(job_group))
            for job_group in job_groups
        )
        == 2
    )
    assert set(sc._jsc.getPersistentRDDs()) <= cached_rdds_before


def test_sharded_search_matches_local_search_with_multiple_vocabularies(
    spark, monkeypatch
):
    # Synthetic token IDs: three languages with a few shared terms, widely varying lengths, and some duplicates.
    rng = np.random.default_rng(3)
    dtype = np.dtype("<u2")
    token_arrays = [
        rng.zipf(1.2, rng.choice([2, 20, 400])) % 700 + 600 * (n % 3)
        for n in range(6000)
    ]
    token_arrays += token_arrays[:20] * 30
    rows = [
        (n % 6500, n % 7, len(ids), ids.astype(dtype).tobytes())
        for n, ids in enumerate(token_arrays)
    ]
    docs_df = spark.createDataFrame(
        rows, "identity bigint, digest bigint, n_tokens bigint, ids binary"
    )
    docs_df = materialize(
        docs_df.selectExpr("*", "monotonically_increasing_id() AS key")
    )
    doc_frequencies = np.bincount(
        np.concatenate([np.unique(ids) for ids in token_arrays])
    )
    statistics = bm25.CorpusStatistics(
        len(token_arrays), sum(map(len, token_arrays)), doc_frequencies
    )
    local = retrieval.LocalSearch(docs_df.toArrow(), dtype, statistics)
    keys = local.docs["key"]
    identities = local.docs["identity"].to_pylist()

    def get_top_hits(search, top_k: int, used_indices: np.ndarray) -> list[list[tuple]]:
        doc_indices = search.numbers(keys)
        search.unused[doc_indices[used_indices]] = False
        query_batch = [
            retrieval.Query(int(doc_indices[i]), {identities[i]}) for i in range(150)
        ]
        return [
            hits[["identity", "digest", "n_tokens", "score"]].tolist()
            for hits in search.best(query_batch, top_k)
        ]

    permutation = rng.permutation(len(token_arrays))
    with closing(retrieval.ShardedSearch(docs_df, dtype, statistics)) as sharded:
        for top_k, n_used in [(1, 0), (32, 500), (64, 3000)]:
            assert get_top_hits(sharded, top_k, permutation[:n_used]) == get_top_hits(
                local, top_k, permutation[:n_used]
            )

        # Tasks that initially return too few hits must be queried again for the rest.
        original_search = sharded._search
        monkeypatch.setattr(
            sharded,
            "_search",
            lambda query_batch, top_k, n: original_search(
                query_batch, top_k, n if n == top_k else 5
            ),
        )
        for top_k, n_used in [(32, 3000), (32, 6590)]:
            assert get_top_hits(sharded, top_k, permutation[:n_used]) == get_top_hits(
                local, top_k, permutation[:n_used]
            )


def test_search_steps_create_no_dataframes_and_tokens_are_shuffled_once(
    spark, monkeypatch, capsys
):
    docs_df = create_dataframe(
        spark,
        "doc_id bigint, text string",
        [(n, prose(n, 5 + n % 40)) for n in range(60)],
    )
    original_best = retrieval.ShardedSearch.best
    original_init = type(docs_df).__init__
    created_dfs = []
    df_counts_per_step = []

    def spy_init(df, *args):
        created_dfs.append(df)
        original_init(df, *args)

    def spy_best(search, *args):
        count_before = len(created_dfs)
        hits = original_best(search, *args)
        df_counts_per_step.append(len(created_dfs) - count_before)
        return hits

    monkeypatch.setattr(packing, "ONE_TASK_TOKENS", 0)
    monkeypatch.setattr(type(docs_df), "__init__", spy_init)
    monkeypatch.setattr(retrieval.ShardedSearch, "best", spy_best)
    packed_df = pack_by_retrieval(docs_df, window=128, shard_windows=4)
    assert created_dfs and set(df_counts_per_step) == {0}
    packed_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert count_misplaced_documents(collect_rows(packed_df), 128) == 0


def test_lazy_and_eager_hit_fetching_produce_same_order(monkeypatch):
    # Synthetic token IDs. Every seed ranks the same long duplicates first, followed by its own neighbours.
    rng = np.random.default_rng(5)
    dtype = np.dtype("<u2")
    token_arrays = [rng.choice(400, 40, replace=False) for _ in range(1200)] + [
        np.tile(np.arange(400), 3)
    ] * 300
    ids = np.concatenate(token_arrays).astype(dtype)
    offsets = lengths_to_offsets(list(map(len, token_arrays)))
    keys = np.arange(len(token_arrays))
    columns = {
        "n_tokens": np.diff(offsets),
        "ids": workers.pack_binary_column(ids, offsets),
    }
    docs = pa.table(dict.fromkeys(retrieval.TIE_BREAK_COLUMNS, keys) | columns)
    statistics = bm25.CorpusStatistics(
        len(token_arrays),
        len(ids),
        np.bincount(np.concatenate(list(map(np.unique, token_arrays)))),
    )
    original_best = retrieval.LocalSearch.best
    fetch_sizes = []

    def spy_best(search, query_batch, top_k):
        fetch_sizes.append(top_k)
        return original_best(search, query_batch, top_k)

    def compute_order() -> list[list[int]]:
        chains = packing._compute_packing_order(
            retrieval.LocalSearch(docs, dtype, statistics), docs.slice(0, 100), 32
        )
        return [chain.tolist() for chain in chains]

    monkeypatch.setattr(retrieval.LocalSearch, "best", spy_best)
    lazy_order = compute_order()
    assert fetch_sizes != sorted(fetch_sizes)
    for margin in (0, len(token_arrays)):
        monkeypatch.setattr(packing, "_FETCH_MARGIN", margin)
        assert compute_order() == lazy_order


def test_approximate_score_rounding_does_not_prune_top_documents():
    # Synthetic weights: each document permutes the same values and appends one that differs only slightly.
    rng = np.random.default_rng(6)
    terms = np.arange(301)
    shared_weights = rng.uniform(1, 9, 300)
    weights = np.array(
        [[*rng.permutation(shared_weights), n * 2.0**-24] for n in range(200)],
        np.float32,
    )
    (scores,) = bm25.Postings.of([terms] * 200, weights).scores([[terms]], 200)
    thresholds = np.array([[-np.inf]])
    unused_mask = np.ones(200, bool)
    duplicate_mask = np.zeros((1, 200), bool)
    _, doc_indices, exact_scores = scores.exact(
        retrieval._candidate_mask(scores, thresholds, 3, unused_mask, duplicate_mask)
    )
    assert doc_indices[np.argsort(-exact_scores)[:3]].tolist() == [199, 198, 197]
    assert exact_scores.tolist() == [
        math.fsum(doc_weights.tolist()) for doc_weights in weights[doc_indices]
    ]


def test_unpickled_postings_accumulate_rare_terms_without_casting():
    # Synthetic postings: each document has one unique term.
    terms = np.arange(1000)[:, None]
    weights = np.arange(1000, dtype=np.float32)[:, None]
    unpickled_postings = pickle.loads(pickle.dumps(bm25.Postings.of(terms, weights)))
    (scores,) = unpickled_postings.scores([[np.arange(5)]], 1000)
    with mock.patch.object(np, "add", wraps=np.add) as mock_add:
        assert scores.rough().tolist() == [[0, 1, 2, 3, 4] + [0] * 995]
    accumulator, _, increments = mock_add.at.call_args.args
    assert increments.dtype is accumulator.dtype


def test_scoring_skips_used_and_below_threshold_documents(monkeypatch):
    # Synthetic single-term documents. Document 3 ties with the first shard's lowest hit and wins on its lower index.
    def build_shard(doc_indices: list[int], weights: list[int]) -> retrieval._Shard:
        hits = np.array(
            [(n, n, 0, 1, weight) for n, weight in zip(doc_indices, weights)],
            retrieval._HIT_DTYPE,
        )
        postings = bm25.Postings.of(
            [np.array([7])] * len(hits), np.array(weights, np.float32)[:, None]
        )
        return retrieval._Shard(hits, np.array(doc_indices), postings)

    original_rough = bm25.Scores.rough
    scored_doc_counts = []

    def spy_rough(scores):
        scored_doc_counts.append(scores.matrix.shape[1])
        return original_rough(scores)

    monkeypatch.setattr(bm25.Scores, "rough", spy_rough)
    monkeypatch.setattr(gc, "freeze", lambda: None)
    shards = [
        build_shard([6, 7, 8, 9], [9, 8, 7, 5]),
        build_shard([2, 3, 4, 5], [6, 5, 4, 3]),
    ]
    unused_bitmap = np.packbits(~np.isin(np.arange(10), [2, 6, 7]))
    mock_broadcast = mock.Mock(
        value=([np.array([7])], [[]], [np.array([0])], unused_bitmap)
    )
    (candidates,) = retrieval._search_shards(mock_broadcast, 2, shards)
    assert retrieval._take_top_k(candidates, 2).hits()[0][
        ["number", "score"]
    ].tolist() == [(8, 7), (3, 5)]
    assert scored_doc_counts == [2, 1]


def test_search_worker_excludes_modules_from_garbage_collection(spark):
    def is_numpy_gc_tracked(seed: int) -> bool:
        list(
            retrieval._get_seed_terms(
                np.array([seed]), (np.array([seed]), np.array([7]), np.array([0, 1]))
            )
        )
        return any(obj is np for obj in gc.get_objects())

    distribute_library(spark)
    assert spark.sparkContext.parallelize([0], 1).map(
        is_numpy_gc_tracked
    ).collect() == [False]


def test_documents_are_clustered_by_vocabulary():
    rng = np.random.default_rng(4)
    docs = [rng.choice(40, 25, replace=False) + 35 * (n % 4 == 0) for n in range(80)]
    clusters = list(bm25.cluster_by_vocabulary(docs, 10))
    assert sorted(np.concatenate(clusters)) == list(range(80))
    assert all(
        len(cluster) >= 10 and len(set(cluster % 4 == 0)) == 1 for cluster in clusters
    )
    assert [
        len(cluster) for cluster in bm25.cluster_by_vocabulary([docs[0]] * 30, 1)
    ] == [30]


def test_index_scores_match_bm25_formula():
    rng = random.Random(2)
    docs = [rng.choices(range(30), k=rng.randint(1, 40)) for _ in range(20)]
    doc_frequencies = np.bincount([term for doc in docs for term in set(doc)]) + 5
    ids = np.concatenate(docs).astype(np.uint16)
    offsets = lengths_to_offsets([len(doc) for doc in docs])
    index = bm25.Index(ids, offsets, bm25.CorpusStatistics(100, 2500, doc_frequencies))
    index.unused[:10] = False

    def compute_expected_score(doc: list[int]) -> float:
        return sum(
            math.log(
                1 + (100 - doc_frequencies[term] + 0.5) / (doc_frequencies[term] + 0.5)
            )
            * (
                2.2
                * doc.count(term)
                / (doc.count(term) + 1.2 * (0.25 + 0.75 * len(doc) / 25))
            )
            for term in set(docs[3])
        )

    assert index.scores(3) == pytest.approx(
        [-math.inf] * 10 + [compute_expected_score(doc) for doc in docs[10:]]
    )
