"""Tests for the k-nearest-neighbour quality classifier: held-out accuracy and similarity-weighted voting."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from skyledger.llm import queries
from skyledger.llm.quality_neighbours import SIMILARITY_EXPONENT, NeighbourVote
from tests.harness import assert_same_rows, collect_rows
from tests.llm.corpora import CORPORA, map_concurrently, stored_rows, write_documents


def is_held_out(doc_id: int | None) -> bool | None:
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def labels(corpora) -> dict[int, int]:
    return {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{corpora['sample']}/labels.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def scores(spark, corpora, labels, tmp_path_factory):
    flipped_labels = [
        (doc_id, label ^ is_held_out(doc_id)) for doc_id, label in labels.items()
    ]
    tampered = write_documents(
        tmp_path_factory.mktemp("tampered"),
        stored_rows(corpora["sample"]),
        flipped_labels,
    )
    folders = {**corpora, "tampered": str(tampered)}
    return map_concurrently(
        folders, lambda folder: collect_rows(queries.quality_scores(spark, folder))
    )


@pytest.mark.parametrize("name", CORPORA)
def test_every_row_gets_a_score(scores, corpora, name):
    expected = [
        (doc_id, is_held_out(doc_id)) for doc_id, _, _ in stored_rows(corpora[name])
    ]
    assert_same_rows([row[:2] for row in scores[name]], expected)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scores[name]
    )


@pytest.mark.parametrize(("label", "least_right"), [(0, 0.8), (1, 0.98)])
def test_held_out_recall_meets_threshold(scores, labels, label, least_right):
    predicted = [
        row.predicted
        for row in scores["sample"]
        if row.held_out and labels.get(row.doc_id) == label
    ]
    assert predicted.count(label) >= least_right * len(predicted) > 0


def test_held_out_labels_do_not_leak_into_scores(scores):
    assert_same_rows(scores["tampered"], scores["sample"])


def test_vote_weights_neighbours_by_similarity_and_includes_ties():
    examples = np.array(
        [[1, 0], [0.8, 0.6], [0.8, -0.6], [0.6, 0.8], [-1, 0]], np.float32
    )
    model = NeighbourVote(
        np.ones(1), np.ones((1, 2)), examples, np.array([0, 1, 1, 0, 1])
    )
    tied_weight = 2 * 0.8**SIMILARITY_EXPONENT
    assert model.vote(np.array([[1, 0], [0, 0]], np.float32), 2) == pytest.approx(
        [tied_weight / (1 + tied_weight), 0.6], abs=1e-5
    )


def test_saved_model_reproduces_scores(spark, corpora, scores, tmp_path):
    queries.quality_scores(spark, corpora["odd"], str(tmp_path))
    scored = NeighbourVote.load(spark, str(tmp_path)).score(
        queries.read_table(spark, corpora["odd"])
    )
    assert_same_rows(
        collect_rows(scored), [(row.doc_id, row.score) for row in scores["odd"]]
    )
