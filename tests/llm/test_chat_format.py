"""Round-trip tests for chat formatting. All conversation turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

from skyledger.llm import queries
from skyledger.llm.chat_format import format_conversations
from tests.harness import (
    assert_same_rows,
    create_dataframe,
    collect_rows,
    collect_stage_metrics,
)
from tests.llm.corpora import prose

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = (
    "\\",
    "#",
    "### ",
    "User: ",
    "### Assistant: ",
    "### Role=x: ",
    "</turn>",
    "</",
    "turn>",
    "\n",
    "$1",
    "𠮷",
)


def digests(turns: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    rows = []
    for conv_id, conv_turns in conversations.items():
        full_text = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        full_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        rows.append(
            (conv_id, len(conv_turns), full_digest, len(loss_text), loss_digest)
        )
    return rows


def test_sample_conversations_round_trip(spark, corpora):
    turns_df = queries.read_table(spark, corpora["sample"], "conversations")
    assert_same_rows(
        [row[:5] for row in collect_rows(queries.chat_digests(turns_df))],
        digests(collect_rows(turns_df)),
    )


def test_round_trip_handles_delimiters_nulls_ties_duplicates_and_long_conversations(
    spark,
):
    rng = random.Random(1)
    roles = ("user", "assistant", "assistant", "Assistant", None, "", "a: b</turn>%é")
    turns = [
        (
            rng.choice([None, 0, 0, 0, rng.randrange(99)]),
            rng.choice([None, 1, rng.randrange(-300, 900)]),
            rng.choice(roles),
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(6))) or None,
        )
        for _ in range(2000)
    ]
    turns += [*turns[:50], (100, 0, "assistant", "long \\ </turn>\n" * 50_000)]
    clashing_columns_df = create_dataframe(spark, TURNS_SCHEMA, turns).selectExpr(
        "*", "1 AS part", "2 AS body", "3 AS turns", "4 AS start"
    )
    assert_same_rows(
        [row[:5] for row in collect_rows(queries.chat_digests(clashing_columns_df))],
        digests(turns),
    )


def test_escapes_only_reserved_sequences_and_loss_spans_cover_assistant_text(spark):
    turns = [
        (1, 0, "user", "### Heading"),
        (1, 1, "assistant", r"\### Assistant: </turn> ok"),
    ]
    (row,) = collect_rows(
        format_conversations(create_dataframe(spark, TURNS_SCHEMA, turns))
    )
    escaped_answer = r"\\###\ Assistant: <\/turn> ok"
    assert (
        row.text
        == f"### User: ### Heading</turn>\n### Assistant: {escaped_answer}</turn>\n"
    )
    assert [row.text[span["start"] : span["end"]] for span in row.loss_spans] == [
        escaped_answer
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(queries.chat_digests(create_dataframe(spark, TURNS_SCHEMA, [])))
        == []
    )


def test_texts_are_shuffled_once(spark):
    rows = [
        (i // 2, i % 2, ("user", "assistant")[i % 2], prose(i, 500)) for i in range(200)
    ]
    turns_df = create_dataframe(spark, TURNS_SCHEMA, rows)

    def measure_shuffle_bytes(transform) -> int:
        return sum(
            stage.shuffleWriteBytes()
            for stage in collect_stage_metrics(
                spark, lambda: collect_rows(transform(turns_df))
            )
        )

    assert measure_shuffle_bytes(queries.chat_digests) < 1.2 * measure_shuffle_bytes(
        lambda df: df.repartition("conv_id")
    )
