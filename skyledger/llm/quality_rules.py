"""Rule-based quality filtering. Metrics are computed once into a ledger; a policy is a bitmask over rule failures.

Rows are evaluated independently, so null ids and duplicate rows each get their own entry. A null or empty
text has no words and fails `too_short`. Long texts are processed in full, without a shuffle, in O(n log n) time.
Columns other than `doc_id` and `text` are never read, and an empty table produces an empty ledger.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from skyledger.functions import exprs, evaluate_once, quoted
from skyledger.llm.corpus import WORD, select_texts

_SYMBOL = r"[#*$%&|<>]"
_CAPITALS = r"\p{Lu}+"
_LETTERLESS_WORD = r"\s[^\s\p{L}]++(?!\S)"
_BULLET_LINE = r"\A\s*+[-*•‣◦]\s"
_TRUNCATED_LINE = r"(?:\.\.\.|…)\s*\z"

# Duplicate trigrams are adjacent in `sorted_windows`. Each window that matches a neighbour covers three words.
_REPEATED_WINDOWS = """filter(sorted_windows, (w, i) ->
    w.windows = get(sorted_windows, i - 1).windows OR w.windows = get(sorted_windows, i + 1).windows)"""

METRICS = {
    "n_words": "size(words)",
    "word_chars": "length(concat_ws('', words))",
    "n_symbols": f"regexp_count(text, {quoted(_SYMBOL)})",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_repeat_words": f"size(array_distinct(flatten(transform({_REPEATED_WINDOWS}, w -> sequence(w.`1`, w.`1` + 2)))))",
    "n_lines": "size(lines)",
    "n_capitals": f"length(text) - length(regexp_replace(text, {quoted(_CAPITALS)}, ''))",
    "n_letterless_words": f"regexp_count(' ' || text, {quoted(_LETTERLESS_WORD)})",
    "n_bullet_lines": f"size(filter(lines, line -> line RLIKE {quoted(_BULLET_LINE)}))",
    "n_cut_off_lines": f"size(filter(lines, line -> right(rtrim(line), 4) RLIKE {quoted(_TRUNCATED_LINE)}))",
}

# Failure condition for each rule. Bits are assigned by position, so append new rules to keep stored ledgers valid.
RULES = {
    "too_short": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
    "few_letters": "100 * n_letterless_words > 20 * n_words",
    "shouting": "100 * n_capitals > 50 * word_chars",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_cut_off_lines > 30 * n_lines",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    @property
    def keeps(self) -> str:
        """SQL predicate that is true for ledger entries that pass this policy."""
        return f"(failure_bits & {self.mask} = 0)"


BASE_POLICY = Policy(1, ("too_short", "repeated_words"))
PROSE_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "odd_word_length",
        "few_letters",
        "shouting",
    ),
)
WEB_POLICY = Policy(3, (*PROSE_POLICY.rules, "bullet_list", "cut_off_lines"))


def build_quality_ledger(docs: DataFrame) -> DataFrame:
    """Return one entry per row: `doc_id`, all `METRICS`, and a `failure_bits` bitmask of the failed rules."""
    return _evaluate_rules(select_texts(docs), "doc_id")


def apply_policy(ledger: DataFrame, policy: Policy = WEB_POLICY) -> DataFrame:
    """Add `kept` and `policy_version` columns to a ledger without reading any text."""
    return ledger.withColumns(
        {"kept": F.expr(policy.keeps), "policy_version": lit(policy.version)}
    )


def filter_by_policy(docs: DataFrame, policy: Policy = WEB_POLICY) -> DataFrame:
    """Return the rows that pass the policy. All input columns are passed through in a struct to avoid a join."""
    entries = _evaluate_rules(select_texts(docs, "struct(*) AS document"), "document")
    return apply_policy(entries, policy).where("kept").select("document.*")


def ablations(ledger: DataFrame, policy: Policy = WEB_POLICY) -> DataFrame:
    """Compute each rule's impact from the counts of distinct failure bitmasks. An empty ledger produces no rows.

    `n_failing` counts documents that fail the rule. `n_decided` counts those that fail no other rule in the policy,
    and `words_decided` is their total word count. `fails_with` is a bitmask of the rules it ever fails alongside.
    """
    pattern_counts = ledger.groupBy("failure_bits").agg(
        *exprs("count(*) AS n_docs", "sum(n_words) AS n_words")
    )
    rule_map_args = ", ".join(
        f"{quoted(name)}, {bit}L" for name, bit in RULE_BITS.items()
    )
    fails_rule = "failure_bits & bit <> 0"
    is_sole_failure = f"failure_bits & ({policy.mask} | bit) = bit"
    return (
        pattern_counts.selectExpr("*", f"explode(map({rule_map_args})) AS (rule, bit)")
        .groupBy("rule", F.expr(f"bit & {policy.mask} <> 0 AS in_policy"))
        .agg(
            *exprs(
                f"sum(if({fails_rule}, n_docs, 0)) AS n_failing",
                f"sum(if({is_sole_failure}, n_docs, 0)) AS n_decided",
                f"sum(if({is_sole_failure}, n_words, 0)) AS words_decided",
                f"bit_or(if({fails_rule}, failure_bits ^ bit, 0)) AS fails_with",
            )
        )
    )


def _evaluate_rules(df: DataFrame, passthrough_column: str) -> DataFrame:
    """Compute metrics and failure bits. Word trigrams are compared by 64-bit hash and sorted only if any repeat."""
    lines = f"filter(split(text, '\\n'), line -> line RLIKE {quoted(WORD)})"
    trigram_hashes = "transform(slice(words, 3, size(words)), (word, i) -> xxhash64(words[i], words[i + 1], word))"
    has_duplicates = "size(array_distinct(windows)) < size(windows)"
    sorted_trigrams = "sort_array(arrays_zip(windows, sequence(1, size(windows))))"
    failure_bits = " | ".join(
        f"if({condition}, {RULE_BITS[name]}L, 0L)" for name, condition in RULES.items()
    )
    return (
        df.selectExpr(
            passthrough_column,
            "text",
            evaluate_once(f"regexp_extract_all(text, {quoted(WORD)}, 0)", "words"),
        )
        .selectExpr("*", f"{lines} AS lines", f"{trigram_hashes} AS windows")
        .selectExpr(
            "*",
            evaluate_once(
                f"if({has_duplicates}, {sorted_trigrams}, array())", "sorted_windows"
            ),
        )
        .selectExpr(
            passthrough_column,
            *(f"bigint({expr}) AS {name}" for name, expr in METRICS.items()),
        )
        .selectExpr("*", evaluate_once(failure_bits, "failure_bits"))
    )
