"""Sample sources to target sizes and mix them into shards that each resemble a random sample of the whole mix.

Each source's documents are concatenated in random order, repeated until its target is met, and split into blocks.
A binary tree then allocates the per-source block quotas to shards. Each node samples its left child's share from
the multivariate hypergeometric distribution, which is equivalent to shuffling all blocks but needs only counts.

Null texts have size 0, and documents of size 0 are never sampled. Documents are never truncated, so each source
ends up within half a document of its target. A null source is treated as a separate source. Rows with a null id are
dropped, and duplicate ids are deduplicated by keeping the maximum text. Other columns are ignored, and empty input
yields an empty mix. Random values are hashes of the seed and a sampling key, so reruns and retries are deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyledger.functions import double, exprs, evaluate_once, quoted
from skyledger.functions.draws import DEFAULT_SEED, KeyedRandom
from skyledger.llm.corpus import WORD, one_row_per_id, select_texts, with_prefix_sums
from skyledger.plans.joins import lookup_join, with_join_hint
from skyledger.plans.scratch import materialize

# Non-null join key that sorts sources by code point, with the null source last.
_SOURCE_KEY = "coalesce('0' || source, '1') AS source_key"

# Each tree node is one row with an entry per source. Above this limit, sources are split across multiple trees.
SOURCES_PER_TREE = 256

# A prime larger than any quota, so multiplying by it modulo the quota is a permutation.
_PRIME = 2**61 - 1


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return each document's `doc_id`, `source`, `source_key` and `size` in words, so sampling need not read text."""
    deduplicated = one_row_per_id(select_texts(docs, "string(source) AS source"))
    size_expr = f"bigint(regexp_count(text, {quoted(WORD)})) AS size"
    return materialize(
        deduplicated.selectExpr("doc_id", "source", _SOURCE_KEY, size_expr)
    )


def source_sizes(sizes: DataFrame) -> DataFrame:
    """Return the total `source_size` per source. Add a `weight` column before passing it to `capped_targets`."""
    return sizes.groupBy("source_key", "source").agg(expr("sum(size) AS source_size"))


def with_round_robin_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` to sources round-robin, in code point order with the null source last."""
    ranked = with_prefix_sums(sources, ["source_key"], {"place": "1"})
    weight_expr = f"array({', '.join(map(double, weights))})[int(place % {len(weights)})] AS weight"
    return ranked.selectExpr(*sources.columns, weight_expr)


def capped_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Add a `target` column that splits `total_share` times the corpus size in proportion to the positive `weight`.

    Targets are capped at `max_epochs` times the source size, and the excess is redistributed by weight. Sources
    saturate in order of cap / weight, so one prefix sum in that order finds the water-filling level without iterating.
    """
    cap_expr = f"{double(max_epochs)} * source_size"
    capped = materialize(
        sources.selectExpr("*", f"{cap_expr} AS cap", f"{cap_expr} / weight AS full_at")
    )
    total_size, total_weight = capped.selectExpr(
        "coalesce(sum(source_size), 0)", "coalesce(sum(weight), 0)"
    ).first()
    prefix_sums = with_prefix_sums(
        capped, ["full_at", "source_key"], {"full_size": "cap", "full_weight": "weight"}
    )
    level_expr = f"({double(total_share * total_size)} - full_size) / ({double(total_weight)} - full_weight)"
    (level,) = prefix_sums.selectExpr(f"coalesce(max({level_expr}), 0)").first()
    return capped.selectExpr(
        *sources.columns, f"least(cap, {double(level)} * weight) AS target"
    )


def sample_mix(
    sizes: DataFrame,
    targets: DataFrame,
    block_words: int = 2048,
    shard_blocks: int = 512,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row per sampled document copy: `doc_id`, `size`, `epoch`, `shard` and `position` in the shard."""
    targets = materialize(
        with_prefix_sums(targets, ["source_key"], {"source_start": "source_size"})
    )
    quotas = targets.selectExpr(
        "source_key", f"ceil(target / {block_words:d}) AS quota"
    ).where("quota > 0")
    block_offset = KeyedRandom(seed, "source_key").bits("first block")
    blocks = (
        split_quotas(quotas, shard_blocks, seed)
        .selectExpr("*", "explode(sequence(first, first + n_blocks - 1)) AS slot")
        .selectExpr(
            "shard",
            "source_key",
            f"bigint(pmod(CAST(slot AS decimal(18)) * {_PRIME} + {block_offset}, quota)) AS block",
        )
    )
    copies = _sample_copies(sizes, targets, seed).withColumn(
        "block", expr(f"middle div {block_words:d}")
    )
    shard_window = f"PARTITION BY shard ORDER BY {KeyedRandom(seed, 'doc_id, epoch').bits('position')}, doc_id, epoch"
    return copies.join(blocks.hint("merge"), ["source_key", "block"]).selectExpr(
        "doc_id",
        "size",
        "epoch",
        "shard",
        f"row_number() OVER ({shard_window}) - 1 AS position",
    )


def mixed_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Return a `docs` row for each `mix` row, partitioned by shard and sorted by position. `docs` needs unique ids."""
    mix = materialize(mix.select("doc_id", "shard", "position"))
    sampled_docs = docs.selectExpr("doc_id", "struct(*) AS document").join(
        with_join_hint(mix, mix.count()), "doc_id"
    )
    return (
        sampled_docs.repartition("shard")
        .sortWithinPartitions("shard", "position")
        .select("document.*")
    )


def split_quotas(
    quotas: DataFrame, shard_blocks: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split each `source_key`'s `quota` across equally sized shards of at most `shard_blocks` blocks.

    Each output row assigns a `shard` `n_blocks` of a source's slots, starting at `first`. Nodes are repartitioned at
    every tree level. Each tree contributes as many blocks to a shard as a round-robin assignment of all blocks would.
    """
    quotas = with_prefix_sums(quotas, ["source_key"], {"place": "1", "dealt": "quota"})
    entries_expr = "sort_array(collect_list(struct(source_key, quota, 0L AS first, quota AS n_blocks))) AS entries"
    trees = quotas.groupBy(expr(f"place div {SOURCES_PER_TREE} AS tree"))
    roots = materialize(
        trees.agg(
            *exprs("min(dealt) AS low", "max(dealt + quota) AS high", entries_expr)
        )
    )
    (total_blocks,) = roots.selectExpr("coalesce(max(high), 0)").first()
    n_shards = max(-(-total_blocks // shard_blocks), 1)

    def count_blocks_before(shard: str) -> str:
        count_exprs = [
            f"({bound} div {n_shards} * {shard} + least({shard}, {bound} % {n_shards}))"
            for bound in ("high", "low")
        ]
        return f"({' - '.join(count_exprs)})"

    nodes = roots.selectExpr(
        "low", "high", "0L AS shard", f"{n_shards}L AS beyond", "entries"
    )
    sample_expr = hypergeometric(
        "urn.total",
        "e.n_blocks",
        "urn.wanted",
        KeyedRandom(seed, "shard, beyond, e.source_key, k"),
    )
    # Sample the multivariate distribution sequentially, drawing each source against all remaining sources.
    left_counts_expr = f"""aggregate(
        entries,
        struct({count_blocks_before("beyond")} - {count_blocks_before("shard")} AS total,
               {count_blocks_before("half")} - {count_blocks_before("shard")} AS wanted,
               CAST(array() AS array<bigint>) AS counts),
        (urn, e) -> transform(array({sample_expr}), n ->
            struct(urn.total - e.n_blocks AS total, urn.wanted - n AS wanted, urn.counts || array(n) AS counts))[0],
        urn -> urn.counts)"""

    def build_child_entries(first_slot: str, n_blocks: str) -> str:
        entry_expr = f"struct(e.source_key, e.quota, {first_slot} AS first, {n_blocks} AS n_blocks)"
        return f"filter(zip_with(entries, counts, (e, n) -> {entry_expr}), e -> e.n_blocks > 0)"

    children_expr = f"stack(2, shard, half, {build_child_entries('e.first', 'n')}, half, beyond, {build_child_entries('e.first + n', 'e.n_blocks - n')})"
    for _ in range((n_shards - 1).bit_length()):
        nodes = (
            nodes.selectExpr("*", "(shard + beyond) div 2 AS half")
            .selectExpr("*", evaluate_once(left_counts_expr, "counts"))
            .selectExpr("low", "high", f"{children_expr} AS (shard, beyond, entries)")
            .where("shard < beyond")
            .repartition("low", "shard")
        )
    return nodes.selectExpr("shard", "inline(entries)")


def hypergeometric(total: str, n_successes: str, n_draws: str, rng: KeyedRandom) -> str:
    """Build SQL that samples from Hypergeometric(`total`, `n_successes`, `n_draws`). `rng` must be keyed on `k`.

    Uses the Gumbel-max trick: the argmax of log probability plus Gumbel noise has exactly this distribution. Outcomes
    over 12 standard deviations from the mean are skipped because 53-bit noise cannot make them the maximum.
    """
    mean = f"double({n_draws}) * {n_successes} / {total}"
    max_deviation = f"(12 * sqrt({mean}) + 40)"
    lower_bound = f"greatest(0, {n_draws} + {n_successes} - {total}, floor({mean} - {max_deviation}))"
    upper_bound = f"least({n_draws}, {n_successes}, ceil({mean} + {max_deviation}))"
    score = (
        f"walk.log_p - ln(-ln({rng.integer('noise', 1, 2**53 - 1)} / {double(2**53)}))"
    )
    pmf_ratio = f"double({n_successes} - k) * ({n_draws} - k) / (k + 1) / ({total} - {n_successes} - {n_draws} + k + 1)"
    return f"""aggregate(
        sequence({lower_bound}, {upper_bound}),
        struct(0D AS log_p, struct(double('-inf') AS score, 0L AS outcome) AS best),
        (walk, k) -> struct(
            walk.log_p + ln({pmf_ratio}) AS log_p, greatest(walk.best, struct({score} AS score, k AS outcome)) AS best),
        walk -> walk.best.outcome)"""


def _sample_copies(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Repeat documents once per epoch, keeping copies whose `middle` word offset is below the source's target."""
    randomized = sizes.where("size > 0").selectExpr(
        "doc_id",
        "source_key",
        "size",
        f"{KeyedRandom(seed, 'doc_id').bits('order')} AS lot",
    )
    doc_offsets = with_prefix_sums(
        randomized, ["source_key", "lot", "doc_id"], {"start": "size"}
    )
    return (
        lookup_join(
            doc_offsets,
            targets.select("source_key", "source_size", "source_start", "target"),
            "source_key",
            how="inner",
        )
        .selectExpr("*", "explode(sequence(0, int(target / source_size))) AS epoch")
        .selectExpr(
            "*", "epoch * source_size + start - source_start + size div 2 AS middle"
        )
        .where("middle < target")
        .select("doc_id", "source_key", "size", "epoch", "middle")
    )
