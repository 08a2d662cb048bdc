"""Near-duplicate detection using weighted MinHash LSH, verified by exact weighted Jaccard similarity."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyledger.functions import double, exprs
from skyledger.llm import icws
from skyledger.llm.corpus import one_row_per_id, select_texts, exclude_ids
from skyledger.llm.shingle_weights import WeightedShingles, map_weighted_shingles
from skyledger.llm.workers import (
    LARGE_ROW_WRITE_OPTIONS,
    Batches,
    with_worker_session,
    unpack_binary_column,
)
from skyledger.plans.components import connected_components
from skyledger.plans.frames import union_all
from skyledger.plans.joins import lookup_join
from skyledger.plans.scratch import materialize, materialize_result
from skyledger.plans.sizes import repartition_if_small

# Every step materializes its output, so its shuffle files can be cleaned up immediately.
_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# Approximate block size within an LSH bucket, in shingles or, for short texts, in documents.
_BLOCK_SHINGLES = 2**17
_BLOCK_DOCS = 64

# Floating-point tolerance, so a similarity equal to the threshold passes regardless of summation order.
_ROUNDING = 1e-9

_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "buckets": pa.list_(pa.int64()),
        "mean_rarity": pa.float64(),
        "n_shared": pa.int64(),
        "shared_weight": pa.float64(),
        "total": pa.float64(),
        "shingles": pa.binary(),
        "weights": pa.binary(),
    }
)
_VECTOR_COLUMNS = ("total", "shingles", "weights")
_EDGE_SCHEMA = "node bigint, neighbour bigint"


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 24,
    rows_per_band: int = 5,
) -> DataFrame:
    """Return each document's `class_id` (the lowest id in its connected component), `class_size` and `kept` flag.

    Two documents are connected if they share an LSH bucket and the weighted Jaccard similarity of their TF-IDF
    shingles is at least `threshold`. With the defaults, the false negative rate at the threshold is 1 in 14,000.
    Identical texts count once in document frequencies, so running exact deduplication first does not change the
    clusters. Bucket sizes are not capped. Each shingle's IDF is capped at the typical value for its document, so an
    edit lowers similarity no more among many duplicates than between two.

    Null texts are treated as empty, texts with too few words form a single shingle, and long texts are not truncated.
    Rows with a null id are dropped, and duplicate ids are deduplicated by keeping the maximum text. Other columns
    are ignored, and empty input yields an empty result.
    """
    threshold -= _ROUNDING

    def build_clusters() -> DataFrame:
        texts = with_worker_session(one_row_per_id(select_texts(docs)), _SETTINGS)
        digests = materialize(
            texts.selectExpr(
                "doc_id", "unhex(sha2(text, 256)) AS digest", "octet_length(text) AS n"
            )
        )
        (text_bytes,) = digests.selectExpr("coalesce(sum(n), 0)").first()
        exact_edges = materialize(_exact_duplicate_edges(digests))
        unique_texts = repartition_if_small(
            exclude_ids(texts, exact_edges.selectExpr("node AS doc_id")), "doc_id"
        )
        build_profiles = partial(_build_profiles, threshold, bands, rows_per_band)
        profiles = map_weighted_shingles(
            unique_texts, text_bytes, shingle_words, build_profiles, _PROFILE_SCHEMA
        )
        edges = union_all(
            [
                exact_edges,
                *_build_similarity_edges(
                    materialize(profiles, **LARGE_ROW_WRITE_OPTIONS), threshold
                ),
            ]
        )
        return connected_components(
            digests.selectExpr("doc_id AS node"), edges
        ).selectExpr(
            "node AS doc_id",
            "component AS class_id",
            "size AS class_size",
            "node = component AS kept",
        )

    return materialize_result(docs.sparkSession, build_clusters)


def _exact_duplicate_edges(digests: DataFrame) -> DataFrame:
    duplicate_groups = (
        digests.groupBy("digest")
        .agg(*exprs("min(doc_id) AS neighbour", "count(*) AS size"))
        .where("size > 1")
    )
    duplicates = lookup_join(digests, duplicate_groups, "digest", how="inner").where(
        "doc_id > neighbour"
    )
    return duplicates.selectExpr("doc_id AS node", "neighbour")


def _build_profiles(
    threshold: float, bands: int, rows: int, documents: Iterator[WeightedShingles]
) -> pa.Table:
    """Build the LSH bucket keys and weighted shingle vector for each document.

    Only shared shingles can match, so only those are stored. Documents with too little shared weight are skipped.
    """
    profiles = [
        {
            "doc_id": doc.doc_id,
            "buckets": icws.band_keys(doc.shingles, doc.weights, bands, rows),
            "mean_rarity": doc.mean_rarity,
            "n_shared": doc.shared.sum(),
            "shared_weight": doc.weights.sum(where=doc.shared),
            "total": doc.weights.sum(),
            "shingles": doc.shingles[doc.shared].tobytes(),
            "weights": doc.weights[doc.shared].tobytes(),
        }
        for doc in documents
        if doc.weights.sum(where=doc.shared) >= threshold * doc.weights.sum()
    ]
    return pa.Table.from_pylist(profiles, _PROFILE_SCHEMA)


def _build_similarity_edges(profiles: DataFrame, threshold: float) -> list[DataFrame]:
    """Build enough edges to connect all similar documents in each bucket without enumerating every pair.

    Each member is compared with the bucket's hub (the member with the lowest mean IDF), unless its shared weight is
    too low to match even the lowest-weight member. This resolves large groups of near duplicates in linear time.
    Any unresolved members are then compared with all other members.
    """
    bucket_entries = profiles.selectExpr(
        "* EXCEPT (buckets, shingles, weights)", "explode(buckets) AS bucket"
    )
    bucket_aggs = exprs(
        "min(struct(mean_rarity, doc_id)) AS hub",
        "min(total) AS lightest",
        "count(*) AS size",
    )
    could_match = (
        f"shared_weight >= {double(threshold)} * (total + lightest - shared_weight)"
    )
    members = materialize(
        lookup_join(
            bucket_entries,
            bucket_entries.groupBy("bucket").agg(*bucket_aggs).where("size > 1"),
            "bucket",
            how="inner",
        )
        .where(f"doc_id <> hub.doc_id AND {could_match}")
        .selectExpr(
            "bucket",
            "size",
            "n_shared",
            "doc_id AS node",
            "hub.doc_id AS neighbour",
            "hub",
        )
    )
    vectors = profiles.selectExpr("doc_id AS node", *_VECTOR_COLUMNS).hint("merge")
    hub_vectors = vectors.selectExpr(
        "node AS neighbour", *(f"{name} AS hub_{name}" for name in _VECTOR_COLUMNS)
    )
    candidate_pairs = lookup_join(
        members.select("node", "neighbour", "hub").distinct(), vectors, "node"
    )
    verified_pairs = lookup_join(candidate_pairs, hub_vectors, "neighbour").mapInArrow(
        partial(_filter_similar_pairs, threshold), candidate_pairs.schema[:3]
    )
    hub_edges = materialize(verified_pairs)
    tiles = lookup_join(
        _build_tiles(_flag_unresolved_members(members, hub_edges)), vectors, "node"
    ).groupBy("bucket", "tile")
    return [
        hub_edges.drop("hub"),
        tiles.applyInArrow(
            lambda tile: _find_spanning_edges(tile, threshold), _EDGE_SCHEMA
        ),
    ]


def _flag_unresolved_members(members: DataFrame, hub_edges: DataFrame) -> DataFrame:
    """Flag a member as `in_doubt` unless it matched its hub or both have the same anchor (lowest-IDF matched hub)."""
    anchors = hub_edges.groupBy("node").agg(expr("min(hub).doc_id AS anchor"))
    members = lookup_join(members.where("size > 2").drop("hub"), anchors, "node")
    members = lookup_join(members, anchors.toDF("neighbour", "hub_anchor"), "neighbour")
    members = lookup_join(members, hub_edges, "node", "neighbour")
    is_unresolved = "hub IS NULL AND (anchor = hub_anchor) IS NOT TRUE AS in_doubt"
    return materialize(members.selectExpr("bucket", "node", "n_shared", is_unresolved))


def _build_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each bucket into blocks, unresolved members first, and pair the blocks into tiles.

    At least one of the two blocks in each tile is a block of unresolved members.
    """
    block_fraction = f"greatest(n_shared / {_BLOCK_SHINGLES}, 1 / {_BLOCK_DOCS})"
    block_counts = members.groupBy("bucket").agg(
        *exprs(
            f"ceil(sum(if(in_doubt, {block_fraction}, 0))) AS doubtful",
            f"ceil(sum(if(in_doubt, 0, {block_fraction}))) AS settled",
        )
    )
    return (
        lookup_join(members, block_counts.where("doubtful > 0"), "bucket", how="inner")
        .selectExpr(
            "*",
            "if(in_doubt, pmod(xxhash64(node), doubtful), doubtful + pmod(xxhash64(node), settled)) AS block",
            "explode(sequence(0, doubtful + if(in_doubt, settled, 0) - 1)) AS other",
        )
        .where("block <> other OR doubtful + settled = 1")
        .selectExpr(
            "bucket",
            "struct(least(block, other), greatest(block, other)) AS tile",
            "node",
            "in_doubt",
        )
    )


def _filter_similar_pairs(threshold: float, batches: Batches) -> Batches:
    def is_similar(pair: dict) -> bool:
        shingles = (
            np.frombuffer(pair[name], np.uint64)
            for name in ("shingles", "hub_shingles")
        )
        _, member_idx, hub_idx = np.intersect1d(
            *shingles, assume_unique=True, return_indices=True
        )
        intersection = np.minimum(
            np.frombuffer(pair["weights"])[member_idx],
            np.frombuffer(pair["hub_weights"])[hub_idx],
        ).sum()
        return intersection >= threshold * (
            pair["total"] + pair["hub_total"] - intersection
        )

    for batch in batches:
        similar_mask = pa.array(map(is_similar, batch.to_pylist()), pa.bool_())
        yield batch.select(["node", "neighbour", "hub"]).filter(similar_mask)


def _find_spanning_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare each unresolved member with the whole tile, keeping only edges that merge separate components."""
    nodes = tile["node"].to_numpy()
    total_weights = tile["total"].to_numpy()
    weights, offsets = unpack_binary_column(tile["weights"], np.float64)
    unique_shingles, shingle_idx = np.unique(
        unpack_binary_column(tile["shingles"], np.uint64)[0], return_inverse=True
    )
    components, edges = np.arange(len(nodes)), []
    for member in np.flatnonzero(tile["in_doubt"].to_numpy()):
        member_slice = slice(offsets[member], offsets[member + 1])
        dense_weights = np.zeros(len(unique_shingles))
        dense_weights[shingle_idx[member_slice]] = weights[member_slice]
        intersection = np.add.reduceat(
            np.minimum(dense_weights[shingle_idx], weights), offsets[:-1]
        )
        similar_mask = intersection >= threshold * (
            total_weights + total_weights[member] - intersection
        )
        components_to_merge = np.unique(
            components[similar_mask & (components != components[member])]
        )
        edges += [(member, component) for component in components_to_merge]
        components[np.isin(components, components_to_merge)] = components[member]
    endpoints = nodes[np.array(edges, np.int64).reshape(-1, 2)]
    return pa.table({"node": endpoints[:, 0], "neighbour": endpoints[:, 1]})
