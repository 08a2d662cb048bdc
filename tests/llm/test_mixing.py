"""Tests for source mixing: per-source targets, the quota-splitting tree, and sampling."""

from collections import Counter, defaultdict
from itertools import cycle
from math import comb

import pytest

from skyledger.functions.draws import KeyedRandom
from skyledger.llm import mixing, queries
from skyledger.session import clone_session
from tests.harness import assert_same_rows, create_dataframe, collect_rows
from tests.llm.corpora import CORPORA, WORD, map_concurrently, stored_rows, texts_by_id


def expected_redistributed_targets(source_sizes: Counter) -> dict:
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle((5, 2, 1)),
        )
    )
    targets = {}
    while weights:
        scale = (1.5 * source_sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_targets = {
            source: 2 * source_sizes[source]
            for source, weight in weights.items()
            if scale * weight > 2 * source_sizes[source]
        }
        targets |= capped_targets or {
            source: scale * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


@pytest.fixture(scope="module")
def mixes(spark, corpora):
    return map_concurrently(
        corpora, lambda corpus_dir: collect_rows(queries.source_mix(spark, corpus_dir))
    )


@pytest.mark.parametrize("name", CORPORA)
def test_sampled_size_per_source_is_within_half_a_document_of_target(
    mixes, corpora, name
):
    texts = texts_by_id(corpora[name])
    source_by_id = {
        doc_id: source
        for doc_id, text, source in stored_rows(corpora[name])
        if texts.get(doc_id) == text
    }
    assert_same_rows(
        [row[:2] for row in mixes[name]],
        [(doc_id, len(WORD.findall(text))) for doc_id, text in texts.items()],
    )
    rows_by_source = defaultdict(list)
    for row in mixes[name]:
        assert row.taken in (0, row.size, 2 * row.size)
        rows_by_source[source_by_id[row.doc_id]].append(row)
    source_sizes = Counter(
        {
            source: sum(row.size for row in rows)
            for source, rows in rows_by_source.items()
        }
    )
    for source, target in expected_redistributed_targets(source_sizes).items():
        rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target)
            == (source_sizes[source], pytest.approx(target))
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1
        )


def test_multi_shard_mix_is_complete_and_independent_of_partitioning(
    spark, mixes, corpora
):
    def sample_with_partitions(n_partitions: int) -> list[tuple]:
        settings = {"spark.sql.shuffle.partitions": n_partitions}
        settings["spark.sql.adaptive.coalescePartitions.enabled"] = "false"
        sizes_df = mixing.document_sizes(
            queries.read_table(clone_session(spark, settings), corpora["sample"])
        )
        return collect_rows(
            mixing.sample_mix(
                sizes_df,
                queries.mix_targets(sizes_df),
                block_words=500,
                shard_blocks=200,
            )
        )

    single_partition_rows, multi_partition_rows = map_concurrently(
        {"few": "1", "many": "5"}, sample_with_partitions
    ).values()
    assert_same_rows(single_partition_rows, multi_partition_rows)
    assert Counter(row.doc_id for row in single_partition_rows) == Counter(
        {row.doc_id: row.taken // row.size for row in mixes["sample"]}
    )
    shard_sizes = Counter(row.shard for row in single_partition_rows)
    assert len(shard_sizes) > 4
    assert_same_rows(
        [row[3:] for row in single_partition_rows],
        [
            (shard, position)
            for shard in shard_sizes
            for position in range(shard_sizes[shard])
        ],
    )


@pytest.mark.parametrize("sources_per_tree", [2, 4])
def test_split_quotas_assigns_each_slot_once_and_balances_shards(
    spark, monkeypatch, sources_per_tree
):
    monkeypatch.setattr(mixing, "SOURCES_PER_TREE", sources_per_tree)
    quotas = {"a": 700, "b": 299, "c": 1, "d": 30}
    leaves = collect_rows(
        mixing.split_quotas(
            create_dataframe(spark, "source_key string, quota bigint", quotas.items()),
            100,
        )
    )
    slots = [
        (row.source_key, row.first + offset)
        for row in leaves
        for offset in range(row.n_blocks)
    ]
    assert_same_rows(
        slots,
        [(source, slot) for source, quota in quotas.items() for slot in range(quota)],
    )
    shard_sizes = Counter(row.shard for row in leaves for _ in range(row.n_blocks))
    assert sorted(shard_sizes) == list(range(11)) and set(shard_sizes.values()) == {
        93,
        94,
    }


def test_samples_follow_hypergeometric_distribution(spark):
    samples_df = spark.range(20_000).selectExpr(
        mixing.hypergeometric("20L", "14L", "9L", KeyedRandom(1, "id, k"))
    )
    frequencies = {
        value: count / 20_000
        for (value,), count in Counter(collect_rows(samples_df)).items()
    }
    assert frequencies == pytest.approx(
        {k: comb(14, k) * comb(6, 9 - k) / comb(20, 9) for k in range(3, 10)}, abs=0.01
    )
