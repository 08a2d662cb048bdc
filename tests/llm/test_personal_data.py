"""Tests for regex seed matching and bootstrapped PII discovery. All addresses and numbers are synthetic."""

import random
import re
from hashlib import sha256

import pytest

from skyledger.llm import queries
from skyledger.llm.personal_data import DISCOVERED_KIND, find_personal_data, redact
from tests.harness import assert_same_rows, create_dataframe, collect_rows
from tests.llm.corpora import CORPORA, map_concurrently, texts_by_id, write_documents

SPAN_COLUMNS = ("doc_id", "kind", "start", "end")
FRAGMENTS = (
    *(
        "a",
        "@",
        ".",
        "-",
        "+",
        " ",
        " ",
        "_",
        "(",
        "1",
        "0",
        "𠮷",
        "\n",
        "x@y.z",
        "1.2.3.4",
        "255.256",
        "0" * 12,
    ),
    *("4111111111111111", "4111-1111 1111 1111", "+44 20 7946 0000"),
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    return (
        16 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def expected_seed_matches(text: str) -> tuple:
    spans = [
        [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
    ]
    serialized = ",".join(span for kind_spans in spans for span in kind_spans)
    return *map(len, spans), sha256(serialized.encode()).hexdigest(), serialized


@pytest.fixture(scope="module")
def folders(corpora, tmp_path_factory):
    rng = random.Random(1)
    fuzz_docs = [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=12))) for doc_id in range(3000)
    ]
    fuzz_docs.append((-1, "a@b" + ".c" * 20_000))
    return {
        **corpora,
        "jumble": str(write_documents(tmp_path_factory.mktemp("jumble"), fuzz_docs)),
    }


@pytest.fixture(scope="module")
def found(spark, folders):
    return map_concurrently(
        folders, lambda folder: collect_rows(queries.personal_data_spans(spark, folder))
    )


@pytest.mark.parametrize("name", [*CORPORA, "jumble"])
def test_seed_spans_match_reference_patterns(found, folders, name):
    expected = [
        (doc_id, *expected_seed_matches(text))
        for doc_id, text in texts_by_id(folders[name]).items()
    ]
    assert_same_rows(
        [
            (*row[:6], re.sub(f",?{DISCOVERED_KIND}.*", "", row.spans))
            for row in found[name]
        ],
        expected,
    )


def test_each_iteration_discovers_more_pii_without_matching_ordinary_numbers(spark):
    local_numbers = [f"020 7946 0{number}00" for number in range(12)]
    texts = [f"Please contact user{number}@example.org" for number in range(120)]
    texts += [f"Please contact {number}" for number in local_numbers]
    texts += [f"My pager is {number}." for number in [*local_numbers, "PG-77120"]]
    texts += [f"It happened on 2025-01-{day:02}" for day in range(1, 20)]
    texts += [
        "It happened on 10.0.0.1",
        "Ask for PG-77120",
        "Please contact 4111 1111 1111 1112",
    ]
    docs = create_dataframe(spark, "doc_id bigint, text string", enumerate(texts))

    def discover_values(iterations: int) -> list[str]:
        spans = collect_rows(
            find_personal_data(docs, iterations).spans.where(
                f"kind = '{DISCOVERED_KIND}'"
            )
        )
        return sorted(texts[span.doc_id][span.start : span.end] for span in spans)

    assert map_concurrently({1: 1, 2: 2}, discover_values) == {
        1: sorted(local_numbers * 2),
        2: sorted([*local_numbers, "PG-77120"] * 2),
    }


def test_redact_masks_all_spans_and_preserves_other_text(spark):
    docs = create_dataframe(
        spark,
        "doc_id bigint, text string",
        [(1, "𠮷 abcdefgh ij."), (2, "clean"), (3, None)],
    )
    spans = [
        (1, "email", 2, 8),
        (1, "ip", 3, 5),
        (1, "card", 6, 10),
        (1, "phone", 11, 13),
    ]
    redacted = redact(
        docs,
        create_dataframe(spark, "a bigint, b string, c bigint, d bigint", spans).toDF(
            *SPAN_COLUMNS
        ),
    )
    assert sorted(collect_rows(redacted)) == [
        (1, "𠮷 [email] [phone]."),
        (2, "clean"),
        (3, ""),
    ]
