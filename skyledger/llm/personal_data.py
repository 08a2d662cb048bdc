"""Detect and redact personal data (PII) using regular expressions and bootstrapped context patterns.

Email addresses, IP addresses, card numbers and phone numbers in known formats serve as seeds. The words around
each candidate identifier form its context patterns. Patterns and candidates are then scored iteratively, following
Brin, "Extracting Patterns and Relations from the World Wide Web" (1998). Candidates that occur in trusted
patterns are also reported, even though they match no seed rule.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, lower, regexp_extract_all

from skyledger.functions import exprs, quoted
from skyledger.llm.corpus import one_row_per_id, select_texts
from skyledger.plans.joins import lookup_join
from skyledger.plans.scratch import materialize

_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_LUHN_SUM = f"""aggregate(
    transform(split(reverse({_DIGITS}), ''), (d, i) -> if(i % 2 = 0, int(d), int(d) * 2 % 10 + int(int(d) > 4))),
    0, (total, d) -> total + d)"""


@dataclass(frozen=True)
class PiiPattern:
    """A regular expression and a SQL predicate that validates each matched `value`."""

    pattern: str
    check: str = "true"


# The lookbehinds and possessive quantifiers do not affect which values match. They keep matching linear in time
# and prevent stack overflows on long runs of characters.
SEED_PATTERNS = {
    "email": PiiPattern(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": PiiPattern(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "forall(split(value, '[.]'), part -> coalesce(try_cast(part AS int), 256) <= 255)",
    ),
    "card": PiiPattern(
        r"[0-9](?:[ -]?[0-9])++",
        f"if(length({_DIGITS}) BETWEEN 16 AND 19, {_LUHN_SUM} % 10 = 0, false)",
    ),
    "phone": PiiPattern(
        r"\+[0-9][ ().0-9-]+[0-9]", f"length({_DIGITS}) BETWEEN 8 AND 15"
    ),
}

# Candidate identifiers are alphanumeric tokens with separators, or digit groups, of a minimum length. Values formatted
# as card numbers or IP addresses are excluded so that context patterns cannot override their validation.
DISCOVERED_KIND = "identifier"
_CARD_OR_IP_PATTERN = r"\A(?:[0-9](?:[ -]?[0-9]){15,18}|[0-9]++(?:\.[0-9]++){3})\z"
_CANDIDATE = PiiPattern(
    r"(?<![\w.@/+-])(?=[\w.@/+-]*?[0-9@])[.@/+-]*+\w++(?:[.@/+-]++\w++|(?<=[0-9]) [0-9]++(?![\w@]|\.\w))*+",
    f"length(value) >= 6 AND value NOT RLIKE {quoted(_CARD_OR_IP_PATTERN)}",
)
KINDS = (*SEED_PATTERNS, DISCOVERED_KIND)

# A context pattern has up to two words, taken from within this many characters on either side of the match.
_CONTEXT_CHARS = 64
_CONTEXT_WORD = r"\p{L}+"
_CONTEXT_PATTERNS = """array_compact(array(
    try_element_at(before, -1) || ' _',
    try_element_at(before, -2) || ' ' || try_element_at(before, -1) || ' _',
    try_element_at(before, -1) || ' _ ' || get(after, 0),
    '_ ' || get(after, 0) || ' ' || get(after, 1)))"""


@dataclass(frozen=True)
class Findings:
    """Detected `spans` (`doc_id`, `kind`, `start`, `end`, `confidence`) and the trusted context `patterns`."""

    spans: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame,
    iterations: int = 3,
    min_confidence: float = 0.7,
    min_support: int = 3,
) -> Findings:
    """Find seed matches (leftmost and non-overlapping per kind) and the identifiers bootstrapped from them.

    A pattern's confidence is the mean score of its distinct values, smoothed with one extra zero-score value. It is
    trusted if its confidence is at least `min_confidence` and at least `min_support` of its values have a score. Seeds
    score 1, and other values take the confidence of their best trusted pattern. Each iteration propagates scores one
    hop further from the seeds. Every occurrence of a discovered value is reported. Offsets are zero-based code
    points, and `end` is exclusive.

    Null and empty texts produce no spans, and long texts are not truncated. Rows with a null id are dropped, and
    duplicate ids are deduplicated by keeping the maximum text. Duplicate texts add no support because only distinct
    values are counted. Other columns are ignored, and empty input yields empty findings.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed.")
    mentions = materialize(_extract_mentions(one_row_per_id(select_texts(docs))))
    is_seed = f"kind <> '{DISCOVERED_KIND}'"
    edges = materialize(
        mentions.selectExpr("value", "explode(patterns) AS pattern").distinct()
    )
    scores = seeds = materialize(
        mentions.where(is_seed).selectExpr("value", "1D AS score").distinct()
    )
    for _ in range(iterations):
        trusted_patterns = (
            lookup_join(edges, scores, "value")
            .groupBy("pattern")
            .agg(
                *exprs(
                    "sum(score) / (count(*) + 1) AS confidence",
                    "count(score) AS support",
                )
            )
            .withColumn("confidence", F.round("confidence", 9))
            .where(f"confidence >= {min_confidence} AND support >= {min_support:d}")
        )
        propagated_scores = lookup_join(
            edges, trusted_patterns, "pattern", how="inner"
        ).selectExpr("value", "confidence AS score")
        scores = materialize(
            seeds.unionByName(propagated_scores)
            .groupBy("value")
            .agg(expr("max(score) AS score"))
        )
    scored_mentions = lookup_join(mentions, scores, "value", how="inner")
    return Findings(
        scored_mentions.selectExpr(
            "doc_id", "kind", "start", "end", "score AS confidence"
        ),
        trusted_patterns,
    )


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return `doc_id` and `text` with each span replaced by a `[kind]` placeholder. Overlapping spans are merged."""
    preceding_window = "OVER (PARTITION BY doc_id ORDER BY start, end, kind ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    spans_by_doc = (
        spans.selectExpr("*", f"coalesce(max(end) {preceding_window}, 0) AS hidden")
        .groupBy("doc_id")
        .agg(
            *exprs(
                "sort_array(collect_list(struct(start, hidden, kind))) AS spans",
                "max(end) AS hidden",
            )
        )
    )
    segments_expr = """transform(filter(spans, s -> s.start >= s.hidden), s ->
        substr(text, int(s.hidden + 1), int(s.start - s.hidden)) || '[' || s.kind || ']')"""
    redacted_expr = f"concat_ws('', {segments_expr}, substr(text, int(coalesce(hidden, 0) + 1))) AS text"
    return (
        one_row_per_id(select_texts(docs))
        .join(spans_by_doc.hint("merge"), "doc_id", "left")
        .selectExpr("doc_id", redacted_expr)
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract all seeds and all candidates that do not overlap a seed, with their offsets and context patterns.

    Spark has no function that returns the offsets of all regex matches, so they are computed from the cumulative
    lengths of the matches and the gaps between them.
    """
    rules = {**SEED_PATTERNS, DISCOVERED_KIND: _CANDIDATE}
    stack_args = ", ".join(
        f"'{kind}', regexp_extract_all(text, {quoted(rule.pattern)}, 0), split(text, {quoted(rule.pattern)})"
        for kind, rule in rules.items()
    )
    validation_cases = " ".join(
        f"WHEN '{kind}' THEN {rule.check}" for kind, rule in rules.items()
    )
    matches_expr = f"""inline(transform(matches, (value, i) -> struct(
        i, value, length(gaps[i]) + length(value), right(gaps[i], {_CONTEXT_CHARS}), left(gaps[i + 1], {_CONTEXT_CHARS})
    ))) AS (place, value, step, before, after)"""
    context_words = {
        side: regexp_extract_all(lower(side), lit(_CONTEXT_WORD), 0)
        for side in ("before", "after")
    }

    def null_unless_seed(column: str) -> str:
        return f"if(kind = '{DISCOVERED_KIND}', NULL, {column})"

    return (
        docs.where("text RLIKE '[0-9@]'")
        .selectExpr(
            "doc_id", f"stack({len(rules)}, {stack_args}) AS (kind, matches, gaps)"
        )
        .selectExpr("doc_id", "kind", matches_expr)
        .repartition("doc_id")
        .selectExpr(
            "*", "sum(step) OVER (PARTITION BY doc_id, kind ORDER BY place) AS end"
        )
        .where(f"CASE kind {validation_cases} END")
        .selectExpr("*", "end - length(value) AS start")
        .selectExpr(
            "*",
            f"max({null_unless_seed('end')}) OVER (PARTITION BY doc_id ORDER BY start) AS last_seed_end",
            f"min({null_unless_seed('start')}) OVER (PARTITION BY doc_id ORDER BY start DESC) AS next_seed_start",
        )
        .where(
            f"kind <> '{DISCOVERED_KIND}' OR (last_seed_end > start OR next_seed_start < end) IS NOT TRUE"
        )
        .withColumns(context_words)
        .selectExpr(
            "doc_id",
            "kind",
            "start",
            "end",
            "value",
            f"{_CONTEXT_PATTERNS} AS patterns",
        )
    )
