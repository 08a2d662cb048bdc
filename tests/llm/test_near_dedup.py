"""Tests that near-duplicate clusters match a brute-force pairwise comparison."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import icws, near_dedup, queries
from skyledger.llm.words import Words
from tests.harness import assert_same_rows, collect_rows
from tests.llm.corpora import (
    CORPORA,
    WORD,
    map_concurrently,
    prose,
    texts_by_id,
    write_documents,
)


def brute_force_clusters(texts: dict[int, str]) -> list[tuple]:
    shingle_counts, postings = {}, defaultdict(list)
    for text in set(texts.values()):
        words = WORD.findall(text.lower())
        shingle_counts[text] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
        for shingle in shingle_counts[text]:
            postings[shingle].append(text)
    idf = {
        shingle: 1 + math.log((1 + len(shingle_counts)) / (1 + len(docs)))
        for shingle, docs in postings.items()
    }
    idf_caps = {
        text: np.percentile([idf[key] for key in counts], range(50, 81)).mean()
        for text, counts in shingle_counts.items()
    }
    total_weights = Counter()
    intersections = Counter()
    for shingle, docs in postings.items():
        weights = {
            text: min(idf[shingle], idf_caps[text]) * shingle_counts[text][shingle]
            for text in docs
        }
        total_weights.update(weights)
        for left, right in combinations(docs, 2):
            intersections[left, right] += min(weights[left], weights[right])
    clusters = {text: {text} for text in shingle_counts}
    for (left, right), intersection in intersections.items():
        if (
            intersection
            >= 0.8 * (total_weights[left] + total_weights[right] - intersection)
            and right not in clusters[left]
        ):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    members = {
        text: [doc_id for doc_id in texts if texts[doc_id] in cluster]
        for text, cluster in clusters.items()
    }
    return [
        (doc_id, members[text][0], len(members[text]), doc_id == members[text][0])
        for doc_id, text in texts.items()
    ]


def families(most_edits: int = 4) -> list[tuple]:
    """Generate variants on both sides of the similarity threshold, plus an edit chain with dissimilar endpoints."""
    rng = random.Random(1)
    base_words = prose(1, 120).split()
    chain_words = prose(2, 120).split()
    texts = []
    for _ in range(120):
        edit_positions = set(rng.sample(range(4, 120, 8), rng.randint(2, most_edits)))
        texts.append(
            " ".join(
                "edited" if i in edit_positions else word
                for i, word in enumerate(base_words)
            )
        )
    for i in range(0, 120, 6):
        chain_words[i] = "edited"
        texts.append(" ".join(chain_words))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def folders(corpora, tmp_path_factory):
    generated_corpora = {
        "families": families(),
        "loose families": families(most_edits=7),
    }
    return corpora | {
        name: str(
            write_documents(
                tmp_path_factory.mktemp("families"), generated_corpora[name]
            )
        )
        for name in generated_corpora
    }


@pytest.fixture(scope="module")
def classes(spark, folders):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(near_dedup, "_BLOCK_DOCS", 8)
        return map_concurrently(
            folders,
            lambda corpus_dir: collect_rows(queries.near_copies(spark, corpus_dir)),
        )


@pytest.mark.parametrize("name", [*CORPORA, "families", "loose families"])
def test_clusters_match_brute_force(classes, folders, name):
    assert_same_rows(classes[name], brute_force_clusters(texts_by_id(folders[name])))


def test_variants_form_large_and_small_clusters(classes):
    cluster_sizes = sorted(row.class_size for row in classes["families"] if row.kept)
    assert cluster_sizes == [20, 120]
    cluster_sizes = sorted(
        row.class_size for row in classes["loose families"] if row.kept
    )
    assert cluster_sizes[0] == 1 and cluster_sizes[-2] >= 10


def test_clusters_many_two_edit_duplicates_and_ignores_shared_footer(spark, tmp_path):
    rng = random.Random(3)
    base_words = prose(3, 120).split()
    footer = prose(4, 60)
    near_duplicates = [" ".join(base_words)]
    for variant_id in range(200):
        edit_positions = rng.sample(range(120), 2)
        near_duplicates.append(
            " ".join(
                f"edit{variant_id}" if i in edit_positions else word
                for i, word in enumerate(base_words)
            )
        )
    unrelated_texts = [f"{prose(seed, 60)} {footer}" for seed in range(10, 60)]
    corpus_dir = write_documents(
        tmp_path, list(enumerate(near_duplicates + unrelated_texts))
    )
    actual = sorted(collect_rows(queries.near_copies(spark, str(corpus_dir))))
    assert [row.class_id for row in actual] == [0] * 201 + list(range(201, 251))


@pytest.mark.parametrize("scale", [1.0, 1.3, 4.0])
def test_minhash_match_rate_approximates_weighted_jaccard_similarity(scale):
    rng = np.random.default_rng(1)
    elements = rng.integers(0, 2**64, 600, np.uint64)
    left_weights = rng.uniform(0.2, 20, 600)
    right_weights = left_weights * np.where(np.arange(600) % 2, scale, 1)
    match_rate = np.mean(
        icws.weighted_minhash(elements[:550], left_weights[:550], 4000)
        == icws.weighted_minhash(elements, right_weights, 4000)
    )
    assert match_rate == pytest.approx(
        left_weights[:550].sum() / right_weights.sum(), abs=0.025
    )


def test_word_hash_is_independent_of_position():
    texts = ["ab ba", "ab", "", " é\tab\n", "ba\0 ba", " "]
    words = Words.of(pa.array(texts))
    expected = [word for text in texts for word in WORD.findall(text)]
    assert words.offsets.tolist() == [0, 2, 3, 3, 5, 7, 7]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )
