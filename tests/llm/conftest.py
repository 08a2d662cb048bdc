"""Shared corpus fixtures for the LLM tests."""

import os

import pytest

from tests.llm.corpora import build_edge_case_documents, write_documents


@pytest.fixture(scope="session")
def corpora(tmp_path_factory) -> dict[str, str]:
    labels = [
        (doc_id, (1, 1, 0, None)[i % 4])
        for i, (doc_id, _, _) in enumerate(build_edge_case_documents())
    ]
    return {
        "sample": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "odd": str(
            write_documents(
                tmp_path_factory.mktemp("odd"), build_edge_case_documents(), labels
            )
        ),
        "empty": str(write_documents(tmp_path_factory.mktemp("empty"), [])),
    }
