"""Span-level deduplication: remove repeated runs of consecutive sentences."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyledger.functions import exprs, evaluate_once, quoted
from skyledger.llm.corpus import WORD, one_row_per_id, collapse_whitespace, select_texts
from skyledger.plans.joins import lookup_join
from skyledger.plans.scratch import materialize
from skyledger.plans.sizes import repartition_if_small

# A sentence ends at a line break, a full-width terminator, or a terminator followed by optional closing quotes
# and then whitespace. Trailing whitespace is included, so concatenating the sentences reproduces the text.
_CLOSING_PUNCTUATION = r"""["')\]”’»]*+"""
SENTENCE = rf"(?!\z)(?:[^.!?。！？\n]++|[.!?]++{_CLOSING_PUNCTUATION}(?=\S))*+[.!?。！？]*+{_CLOSING_PUNCTUATION}\s*+"

# Longer sentences (e.g. in unpunctuated text) could hide a duplicate passage, so they are split into shorter ones.
MAX_SENTENCE_WORDS = 50
RUN_ON_PIECE_WORDS = 15
_RUN_ON = rf"\A\s*+(?:\S++\s++){{{MAX_SENTENCE_WORDS}}}\S"
_SPACED_WORD = r"\s*+\S++\s*+"


def remove_repeated_spans(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Remove every sentence covered by a span that occurred earlier, ordering by `doc_id` and then position.

    Every sentence starts one span and ends one, each containing the fewest sentences needed to reach `min_words`
    words. Together, these spans fully cover any longer run of sentences. A fixed sentence count would not work:
    three short sentences can repeat by chance, while two long ones can be an entire passage.
    Spans are compared by a 96-bit hash after whitespace normalization. Sentences longer than 50 words are first
    split at content-defined boundaries that depend only on nearby words. With the defaults, a verbatim passage is
    always detected if it has 20 words in complete sentences, over 50 words within one sentence, or 120 words in total.

    Returns `doc_id`, the remaining `text`, `removed_sentences` and `removed_chars` for every document. Null text is
    treated as empty, and text without duplicates is unchanged. Texts of any length are searched in full, including
    for duplicates within the same document. Rows with a null id are dropped, rows that share an id are deduplicated
    by keeping the maximum text, other columns are ignored, and an empty table produces an empty result.
    """
    docs = one_row_per_id(select_texts(docs))
    spans = materialize(_extract_spans(repartition_if_small(docs, "doc_id"), min_words))
    remaining_sentences = "transform(array_except(sequence(0, size(sentences) - 1), covered), i -> sentences[i])"
    return (
        docs.join(_find_duplicate_sentences(spans).hint("merge"), "doc_id", "left")
        .selectExpr(
            "*",
            evaluate_once(
                f"if(covered IS NULL, NULL, {_split_sentences()})", "sentences"
            ),
        )
        .selectExpr(
            "*",
            f"if(covered IS NULL, text, concat_ws('', {remaining_sentences})) AS remaining",
        )
        .selectExpr(
            "doc_id",
            "remaining AS text",
            "bigint(if(covered IS NULL, 0, size(covered))) AS removed_sentences",
            "bigint(length(text) - length(remaining)) AS removed_chars",
        )
    )


def _split_sentences() -> str:
    """Return SQL that splits `text` into sentences, splitting run-ons after the minimum-hash word in each window.

    This is winnowing (Schleimer, Wilkerson and Aiken, 2003). Keys pack a word's hash (high bits) and position (low).
    """
    word_keys = f"transform(regexp_extract_all(whole, {quoted(WORD)}, 0), (word, i) -> shiftleft(crc32(word), 31) + i + 1)"
    split_points = f"""transform(sequence(1, size(run.keys) - {RUN_ON_PIECE_WORDS - 1}), i ->
        int(array_min(slice(run.keys, i, {RUN_ON_PIECE_WORDS})) % {2**31}))"""
    chunks = f"""transform(array(struct(regexp_extract_all(whole, {quoted(_SPACED_WORD)}, 0) AS words, {word_keys} AS keys)),
        run -> transform(array(array_distinct(array(0) || {split_points} || array(size(run.keys)))),
            bounds -> transform(slice(bounds, 2, size(bounds)),
                (bound, i) -> concat_ws('', slice(run.words, bounds[i] + 1, bound - bounds[i]))))[0])[0]"""
    is_run_on = f"octet_length(whole) > {2 * MAX_SENTENCE_WORDS} AND whole RLIKE {quoted(_RUN_ON)}"
    sentences = f"regexp_extract_all(text, {quoted(SENTENCE)}, 0)"
    return f"flatten(transform({sentences}, whole -> if({is_run_on}, {chunks}, array(whole))))"


def _span_length(min_words: int, direction: int) -> str:
    """Return SQL counting sentences forward (1) or backward (-1) from `place` to reach `min_words`; null if too few."""
    word_count = f"get(words, place + {direction:d} * (taken - 1))"
    # The accumulator counts down the words still needed, then stores the span length as a negative number.
    fallback_length = f"""aggregate(
        sequence(1, {min_words:d}), {min_words:d},
        (missing, taken) -> CASE WHEN missing < 0 THEN missing
            WHEN missing <= {word_count} THEN -taken
            ELSE missing - {word_count} END,
        missing -> if(missing < 0, -missing, NULL))"""
    # `aggregate` cannot short-circuit, so use a fast path for the common case of spans with few sentences.
    nearby_counts = [f"get(words, place + {direction * step})" for step in range(6)]
    fast_path = " ".join(
        f"WHEN {' + '.join(nearby_counts[:n])} >= {min_words:d} THEN {n}"
        for n in range(1, len(nearby_counts) + 1)
    )
    return f"CASE {fast_path} ELSE {fallback_length} END"


def _extract_spans(docs: DataFrame, min_words: int) -> DataFrame:
    """Return one row per span: `doc_id`, first sentence index (`place`), `length`, and hash (`high`, `low`)."""
    forward_spans = f"transform(words, (n, place) -> struct(place, {_span_length(min_words, 1)} AS length))"
    # Skip positions where a forward span ends: the shortest span ending there is already a forward span.
    backward_ends = "array_except(forward.place, transform(forward, span -> span.place + span.length - 1))"
    backward_spans = f"""transform({backward_ends}, place ->
        transform(array({_span_length(min_words, -1)}), length -> struct(place - length + 1 AS place, length))[0])"""
    word_counts = "transform(plain, s -> octet_length(s) - octet_length(replace(s, ' ')) + int(s <> ''))"
    return (
        docs.selectExpr(
            "doc_id",
            evaluate_once(
                f"transform({_split_sentences()}, s -> trim({collapse_whitespace('s')}))",
                "plain",
            ),
        )
        .selectExpr("*", evaluate_once(word_counts, "words"))
        .selectExpr("*", evaluate_once(forward_spans, "forward"))
        .selectExpr(
            "doc_id",
            f"""inline(transform(forward || {backward_spans}, span ->
                struct(span.place, span.length, concat_ws(' ', slice(plain, span.place + 1, span.length)) AS content)))
                AS (place, length, content)""",
        )
        .where("length IS NOT NULL")
        .selectExpr(
            "doc_id",
            "place",
            "length",
            "xxhash64(content) AS high",
            "hash(content) AS low",
        )
    )


def _find_duplicate_sentences(spans: DataFrame) -> DataFrame:
    """Return the sentence indices to remove from each document. Frequent spans are pre-aggregated before the shuffle."""
    span_counts = spans.groupBy("high", "low").agg(
        *exprs("min(doc_id) AS first_doc", "count(*) AS n")
    )
    duplicate_spans = lookup_join(
        spans, span_counts.where("n > 1").drop("n"), "high", "low", how="inner"
    ).repartition("doc_id")
    return (
        duplicate_spans.selectExpr(
            "*", "min(place) OVER (PARTITION BY doc_id, high, low) AS first_place"
        )
        .where("doc_id > first_doc OR place > first_place")
        .groupBy("doc_id")
        .agg(
            expr(
                "array_distinct(flatten(collect_list(sequence(place, place + length - 1)))) AS covered"
            )
        )
    )
