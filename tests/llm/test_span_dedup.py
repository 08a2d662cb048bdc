"""Tests that span deduplication removes repeated sentence spans and preserves all other text."""

import re
from itertools import pairwise
from zlib import crc32

import pytest

from skyledger.llm import queries
from skyledger.llm.span_dedup import SENTENCE, remove_repeated_spans
from tests.harness import assert_same_rows, create_dataframe, collect_rows
from tests.llm.corpora import CORPORA, WORD, map_concurrently, prose, texts_by_id


def split_sentence(sentence: str) -> list[str]:
    words = list(WORD.finditer(sentence))
    if len(words) <= 50:
        return [sentence]
    hash_keys = [
        (crc32(word.group().encode()), position)
        for position, word in enumerate(words, 1)
    ]
    split_points = {
        min(hash_keys[start : start + 15])[1] for start in range(len(words) - 14)
    } - {len(words)}
    bounds = [
        0,
        *(words[index].start() for index in sorted(split_points)),
        len(sentence),
    ]
    return [sentence[start:end] for start, end in pairwise(bounds)]


def unpunctuated(seed: int, n_words: int) -> str:
    return re.sub(r"[.,\n]", "", prose(seed, n_words))


def brute_force_span_dedup(texts: dict[int, str], min_words: int = 20) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in texts.items():
        raw_sentences = re.findall(SENTENCE.replace(r"\z", r"\Z"), text, re.ASCII)
        sentences = [
            chunk
            for raw_sentence in raw_sentences
            for chunk in split_sentence(raw_sentence)
        ]
        assert "".join(sentences) == text
        words, spans, duplicate_indices = (
            [WORD.findall(sentence) for sentence in sentences],
            set(),
            set(),
        )
        for anchor in range(len(sentences)):
            for scan_range in (range(anchor, len(sentences)), range(anchor, -1, -1)):
                n_words = 0
                for index in scan_range:
                    n_words += len(words[index])
                    if n_words >= min_words:
                        spans.add((min(anchor, index), max(anchor, index)))
                        break
        for first, last in sorted(spans):
            span_words = tuple(
                word for sentence in words[first : last + 1] for word in sentence
            )
            duplicate_indices.update(
                range(first, last + 1) if span_words in seen else ()
            )
            seen.add(span_words)
        remaining = "".join(
            sentence
            for index, sentence in enumerate(sentences)
            if index not in duplicate_indices
        )
        rows.append(
            (doc_id, remaining, len(duplicate_indices), len(text) - len(remaining))
        )
    return rows


@pytest.fixture(scope="module")
def cleaned(spark, corpora):
    return map_concurrently(
        corpora,
        lambda folder: collect_rows(queries.texts_without_repeats(spark, folder)),
    )


@pytest.mark.parametrize("name", CORPORA)
def test_span_dedup_matches_brute_force(cleaned, corpora, name):
    assert_same_rows(cleaned[name], brute_force_span_dedup(texts_by_id(corpora[name])))


def test_keeps_first_occurrence_and_matches_below_min_words(spark):
    texts = [
        "One two. Three four! Five?",
        "New. One  two.\nThree four! Six.",
        "One two.",
        "A b. C d. A b. C d. E.",
    ]
    cleaned = remove_repeated_spans(
        create_dataframe(spark, "doc_id bigint, text string", enumerate(texts)),
        min_words=4,
    )
    assert [row.text for row in sorted(collect_rows(cleaned))] == [
        texts[0],
        "New. Six.",
        texts[2],
        "A b. C d. E.",
    ]


def test_removes_duplicate_passage_including_short_trailing_sentences(spark):
    passage = f"{unpunctuated(1, 25)}. That was all. The end."
    texts = [
        passage,
        passage,
        f"Something new. {passage} And more.",
        "That was all. The end.",
    ]
    cleaned = remove_repeated_spans(
        create_dataframe(spark, "doc_id bigint, text string", enumerate(texts))
    )
    assert [row.text for row in sorted(collect_rows(cleaned))] == [
        passage,
        "",
        "Something new. And more.",
        texts[3],
    ]


@pytest.mark.parametrize(("make", "n_words"), [(unpunctuated, 51), (prose, 120)])
def test_detects_duplicates_at_any_offset_and_preserves_surrounding_text(
    spark, make, n_words
):
    contexts = [
        (make(1000 + doc_id, doc_id % 37), make(2000 + doc_id, doc_id % 41))
        for doc_id in range(400)
    ]
    texts = [
        f"{prefix} {make(doc_id // 2, n_words)} {suffix}"
        for doc_id, (prefix, suffix) in enumerate(contexts)
    ]
    cleaned = sorted(
        collect_rows(
            remove_repeated_spans(
                create_dataframe(spark, "doc_id bigint, text string", enumerate(texts))
            )
        )
    )
    assert [row.text for row in cleaned[0::2]] == texts[0::2]
    for row in cleaned[1::2]:
        prefix, suffix = contexts[row.doc_id]
        assert row.text.startswith(prefix) and row.text.endswith(suffix)
        assert len(row.text.split()) <= len(texts[row.doc_id].split()) - 20


def test_detects_duplicate_at_end_of_long_unpunctuated_text(spark):
    texts = {
        0: unpunctuated(1, 60),
        1: f"{unpunctuated(2, 100_000)} {unpunctuated(1, 60)}",
    }
    cleaned = sorted(
        collect_rows(
            remove_repeated_spans(
                create_dataframe(spark, "doc_id bigint, text string", texts.items())
            )
        )
    )
    assert cleaned == brute_force_span_dedup(texts) and cleaned[1].removed_chars > 0
