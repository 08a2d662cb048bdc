"""Entry points that run each corpus operator with production settings, given a session and a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from skyledger.functions import exprs, evaluate_once
from skyledger.llm import (
    chat_format,
    mixing,
    near_dedup,
    packing,
    personal_data,
    quality_neighbours,
    quality_rules,
    span_dedup,
    token_files,
)
from skyledger.llm.exact_dedup import DuplicateStream
from skyledger.plans.joins import lookup_join, with_join_hint
from skyledger.plans.scratch import materialize
from skyledger.plans.sizes import repartition_if_small
from skyledger.sources.store import Store

HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 = 0"
QUALITY_THRESHOLD = 0.3

MIX_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MIX_MAX_EPOCHS = 2


def read_table(spark: SparkSession, source: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table from the `source` directory."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def texts_without_repeats(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text without duplicate spans, plus counts of the removed sentences and characters."""
    return span_dedup.remove_repeated_spans(read_table(spark, source))


def exact_copies(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Map each document to the lowest id with the same text. Reusing `output` resumes the stream on new files."""
    return DuplicateStream(spark, output).catch_up(f"{source}/documents.parquet")


def near_copies(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the retained representative."""
    return near_dedup.cluster_near_duplicates(read_table(spark, source))


def quality_scores(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 20% of the labels from training.

    The model is saved if `output` is given.
    """
    docs = read_table(spark, source)
    train_labels = (
        read_table(spark, source, "labels")
        .where(f"NOT {HOLDOUT_CONDITION}")
        .selectExpr("doc_id", "quality AS label")
    )
    model = quality_neighbours.NeighbourVote.fit(docs, train_labels)
    if output:
        model.save(spark, output)
    return model.score(docs).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {QUALITY_THRESHOLD}D) AS predicted",
    )


def token_file_digests(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's location, length and checksum."""
    token_dir = token_files.write_token_files(read_table(spark, source), output)
    return token_files.read_token_files(spark, token_dir).selectExpr(
        "* EXCEPT (ids)", "crc32(ids) AS ids_crc32"
    )


def with_piece_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of the token ids to each packed piece."""
    checksum = "crc32(ids) AS ids_crc32"
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    return with_piece_checksums(
        packing.pack_by_retrieval(read_table(spark, source))
    ).drop("ids")


def formatted_conversations(spark: SparkSession, source: str) -> DataFrame:
    """Format each conversation as training text, with its loss mask spans."""
    return chat_format.format_conversations(read_table(spark, source, "conversations"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then compute counts and digests from each one's formatted text and loss mask.

    Single-part conversations are hashed in the partition that formatted them. Only multipart conversations have
    their text shuffled again, because SHA-256 digests of separate parts cannot be combined.
    """
    multipart_ids = materialize(chat_format.find_multipart_conversations(turns))
    multipart_flags = with_join_hint(
        multipart_ids.selectExpr("conv_id AS divided_id", "true AS divided"),
        multipart_ids.count(),
    )
    loss_span_text = chat_format.unescape(
        "substr(text, int(span.start + 1), int(span.end - span.start))"
    )
    content = f"""struct(
        part,
        concat_ws('', transform(turns, t -> t.role || '\\n' || t.text || '\\n')) AS turns,
        concat_ws('', transform(loss_spans, span -> {loss_span_text})) AS loss)"""

    def build_digests_expr(turns_text: str, loss_text: str) -> str:
        return f"""struct(
            unhex(sha2({turns_text}, 256)) AS turns, bigint(length({loss_text})) AS chars, unhex(sha2({loss_text}, 256)) AS loss)"""

    aggregations = exprs(
        "sum(size(turns)) AS n_turns",
        "sum(length(text)) AS formatted_chars",
        f"max(if(divided, NULL, {build_digests_expr('content.turns', 'content.loss')})) AS digests",
        "sort_array(collect_list(if(divided, content, NULL))) AS parts",
    )
    multipart_digests = build_digests_expr(
        "concat_ws('', parts.turns)", "concat_ws('', parts.loss)"
    )
    return (
        chat_format.format_conversations(turns)
        .join(multipart_flags, expr("conv_id <=> divided_id"), "left")
        .selectExpr("*", evaluate_once(chat_format.parse_turns("text"), "turns"))
        .selectExpr("*", evaluate_once(content, "content"))
        .groupBy("conv_id")
        .agg(*aggregations)
        .withColumn("digests", expr(f"coalesce(digests, {multipart_digests})"))
        .selectExpr(
            "conv_id",
            "n_turns",
            "lower(hex(digests.turns)) AS turns_sha256",
            "digests.chars AS loss_chars",
            "lower(hex(digests.loss)) AS loss_sha256",
            "formatted_chars",
        )
    )


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's PII counts by kind, and its spans as comma-separated `kind:start:end` values."""
    docs = read_table(spark, source)
    kind_rank = f"array_position(array{personal_data.KINDS}, kind)"
    span = f"struct({kind_rank} AS rank, start, kind, concat_ws(':', kind, start, end) AS label)"
    spans_by_doc = personal_data.find_personal_data(docs).spans.groupBy("doc_id")
    doc_ids = docs.selectExpr("bigint(doc_id) AS doc_id").dropna().distinct()
    seed_spans = (
        f"filter(spans, span -> span.kind <> '{personal_data.DISCOVERED_KIND}')"
    )

    def build_count_expr(kind: str) -> str:
        return f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"

    return (
        doc_ids.join(
            spans_by_doc.agg(expr(f"sort_array(collect_list({span})) AS spans")),
            "doc_id",
            "left",
        )
        .withColumn("spans", expr("coalesce(spans, array())"))
        .selectExpr(
            "doc_id",
            *map(build_count_expr, personal_data.SEED_PATTERNS),
            f"sha2(concat_ws(',', {seed_spans}.label), 256) AS base_sha256",
            "concat_ws(',', spans.label) AS spans",
            build_count_expr(personal_data.DISCOVERED_KIND),
        )
    )


def redacted_texts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text with every PII span replaced by the name of its kind."""
    docs = read_table(spark, source)
    return personal_data.redact(docs, personal_data.find_personal_data(docs).spans)


def quality_verdicts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the `ledger` and `ablations` tables, and return each ledger entry with its pass/fail result."""
    ledger = quality_rules.build_quality_ledger(
        repartition_if_small(read_table(spark, source), "doc_id")
    )
    store = Store(spark, output).publish(ledger=ledger)
    with store.new_version(keep=True) as version:
        version.write("ablations", quality_rules.ablations(store.read("ledger")))
    leading_columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality_rules.apply_policy(store.read("ledger")).selectExpr(
        *leading_columns,
        f"NOT {quality_rules.BASE_POLICY.keeps} AS base_failed",
        "kept",
        "failure_bits",
        "policy_version",
    )


def mix_targets(doc_sizes: DataFrame) -> DataFrame:
    """Compute the target size of each source in the standard data mix."""
    weighted_sources = mixing.with_round_robin_weights(
        mixing.source_sizes(doc_sizes), MIX_WEIGHTS
    )
    return mixing.capped_targets(weighted_sources, MIX_SHARE, MIX_MAX_EPOCHS)


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return each document with its source's target size, its sampled word count and its shard positions."""
    doc_sizes = mixing.document_sizes(read_table(spark, source))
    targets = mix_targets(doc_sizes)
    aggregations = exprs(
        "sum(size) AS taken",
        "concat_ws(',', sort_array(collect_list(shard || ':' || position))) AS places",
    )
    docs_with_samples = doc_sizes.join(
        mixing.sample_mix(doc_sizes, targets).groupBy("doc_id").agg(*aggregations),
        "doc_id",
        "left",
    )
    return lookup_join(
        docs_with_samples, targets.drop("source"), "source_key"
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "coalesce(places, '') AS places",
    )
