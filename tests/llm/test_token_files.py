"""Round-trip and corruption detection tests for the rANS codec and token files."""

import zlib
from itertools import accumulate

import numpy as np
import pytest

from skyledger.llm import queries, rans
from skyledger.llm.token_files import read_token_files, write_token_files
from skyledger.session import clone_session
from tests.harness import assert_same_rows, collect_rows
from tests.llm.corpora import CORPORA, map_concurrently, texts_by_id, tokenize_texts


def expected_encoded_documents(folder: str) -> list[tuple]:
    texts = texts_by_id(folder)
    encoded = tokenize_texts(texts.values(), 0)
    offsets = accumulate(map(len, encoded), initial=0)
    return [
        (doc_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for doc_id, offset, ids in zip(texts, offsets, encoded)
    ]


def generate_skewed_ids(count: int) -> tuple[np.ndarray, rans.FrequencyTable]:
    ids = np.random.default_rng(count).zipf(1.3, count) % 70_000
    return ids, rans.FrequencyTable.of_counts(np.bincount(ids))


@pytest.fixture(scope="module")
def digests(spark, corpora):
    return map_concurrently(
        corpora, lambda folder: collect_rows(queries.token_file_digests(spark, folder))
    )


@pytest.mark.parametrize("name", CORPORA)
def test_token_files_contain_tokenizer_ids_in_order(digests, corpora, name):
    assert_same_rows(
        digests[name],
        [
            (*row[:3], zlib.crc32(row[3]))
            for row in expected_encoded_documents(corpora[name])
        ],
    )


def test_reads_document_range_across_small_blocks(spark, corpora):
    session = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    folder = write_token_files(
        queries.read_table(session, corpora["sample"]), block_tokens=20_000
    )
    expected = [
        row
        for row in expected_encoded_documents(corpora["sample"])
        if 123 <= row[0] <= 777
    ]
    assert_same_rows(collect_rows(read_token_files(spark, folder, 123, 777)), expected)


@pytest.mark.parametrize("count", [1, 2, 511, 512, 513, 70_001])
def test_block_of_any_length_round_trips(count):
    ids, table = generate_skewed_ids(count)
    assert np.array_equal(rans.decode(rans.encode(ids, table), table), ids)


def test_large_block_compresses_near_entropy_and_segments_decode_independently():
    ids, table = generate_skewed_ids(1_500_000)
    block = bytearray(rans.encode(ids, table))
    probabilities = np.bincount(ids)[ids] / len(ids)
    assert 8 * len(block) < 1.04 * -np.log2(probabilities).sum()
    # Flip a bit to corrupt the first segment.
    block[100_000] ^= 1
    assert np.array_equal(
        rans.decode(block, table, 600_000, 1_400_000), ids[600_000:1_400_000]
    )
    with pytest.raises(rans.CorruptBlockError):
        rans.decode(block, table)


def test_rejects_truncated_block_wrong_frequency_table_and_unknown_id():
    ids, table = generate_skewed_ids(5000)
    block = rans.encode(ids, table)
    for payload, decode_table in [
        (block[:10], table),
        (block[:-40], table),
        (block, generate_skewed_ids(10)[1]),
    ]:
        with pytest.raises(rans.CorruptBlockError):
            rans.decode(payload, decode_table)
    with pytest.raises(ValueError, match="no slot"):
        rans.encode(np.array([0]), table)
