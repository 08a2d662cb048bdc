r"""Format conversations as training text that is verified to parse back into the same turns.

    ### User: What is 2 + 2?</turn>
    ### Assistant: 4</turn>

In a body, a backslash escapes the next character. Each turn is rendered, parsed and compared with its source.
Escapes are added one at a time until the turn round-trips, so text that needs no escaping is left unchanged.
"""

from functools import reduce

from pyspark.sql import DataFrame

from skyledger.functions import exprs, evaluate_once, quoted

ROLE_HEADERS = {
    "system": "System",
    "user": "User",
    "assistant": "Assistant",
    "tool": "Tool",
}
END_OF_TURN = "</turn>"
TURNS_PER_PART = 256

# Applied in order, only as far as needed. Each inserts a backslash into a control sequence.
ESCAPES = (("\\", "\\\\"), (END_OF_TURN, "<\\/turn>"), ("### ", "###\\ "))

# Roles not in ROLE_HEADERS are percent-encoded and written after this prefix.
_CUSTOM_ROLE_PREFIX = "Role="
_HEADER_PATTERN = "|".join(
    [*ROLE_HEADERS.values(), _CUSTOM_ROLE_PREFIX + r"[\w.*+%-]*+"]
)
_TURN_PATTERN = rf"(?s)### ({_HEADER_PATTERN}): (.*?)(?:{END_OF_TURN}|(?=### (?:{_HEADER_PATTERN}): )|\z)"
_ESCAPE_PATTERN = r"(?s)\\(.)"
_TURN_SUFFIX = quoted(END_OF_TURN + "\n")


def format_conversations(
    turns: DataFrame, loss_role: str = "assistant", turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as `conv_id`, `part`, `text` and `loss_spans`.

    `loss_spans` are the zero-based, end-exclusive code point ranges of the `loss_role` bodies. To limit task
    memory, each range of `turns_per_part` turn numbers becomes one row; concatenating the parts in order gives
    the full text. Each complete part is parsed again, and the job fails if it does not round-trip.

    A null text or role is treated as empty, and long texts are not truncated. Null turn numbers sort last, ties
    are broken by role and then text, and duplicate rows are kept as repeated turns. Rows with a null `conv_id`
    form one conversation. Other columns are ignored, and empty input gives an empty result.
    """
    rendered = (
        _assign_parts(turns, turns_per_part)
        .repartition("conv_id", "part")
        .selectExpr("*", f"'### ' || {_role_to_header('role')} || ': ' AS header")
        .selectExpr("*", evaluate_once(_minimally_escaped_body(), "body"))
        .selectExpr(
            "*", f"length(header) + length(body) + length({_TURN_SUFFIX}) AS width"
        )
    )
    window = (
        "PARTITION BY conv_id, part ORDER BY turn, role, text ROWS UNBOUNDED PRECEDING"
    )
    with_offsets = rendered.selectExpr(
        "*", f"sum(width) OVER ({window}) - width + length(header) AS start"
    )
    parts = with_offsets.groupBy("conv_id", "part").agg(
        *exprs(
            "sort_array(collect_list(struct(start, role, text, header, body))) AS turns"
        )
    )
    round_trips = (
        f"{parse_turns('text')} = transform(turns, t -> struct(t.role, t.text))"
    )
    loss_turns = f"filter(turns, t -> t.role = {quoted(loss_role)})"
    return parts.selectExpr(
        "*",
        evaluate_once(
            f"concat_ws('', transform(turns, t -> t.header || t.body || {_TURN_SUFFIX}))",
            "text",
        ),
    ).selectExpr(
        "conv_id",
        "part",
        f"if({round_trips}, text, raise_error('A conversation does not read back as it was written.')) AS text",
        f"transform({loss_turns}, t -> struct(t.start, t.start + length(t.body) AS end)) AS loss_spans",
    )


def find_multipart_conversations(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the `conv_id` of each conversation that spans multiple parts, without reading the text column."""
    parts = _assign_parts(turns, turns_per_part).groupBy("conv_id")
    return (
        parts.agg(*exprs("min(part) < max(part) AS divided"))
        .where("divided")
        .select("conv_id")
    )


def parse_turns(text: str) -> str:
    """Return a SQL expression that parses formatted text into an array of `role` and `text` structs."""

    def extract_group(index: int) -> str:
        return f"regexp_extract_all({text}, {quoted(_TURN_PATTERN)}, {index})"

    turn = f"struct({_header_to_role('title')} AS role, {unescape('content')} AS text)"
    return (
        f"zip_with({extract_group(1)}, {extract_group(2)}, (title, content) -> {turn})"
    )


def unescape(body: str) -> str:
    """Return a SQL expression that removes the backslash escapes from a turn body."""
    return f"regexp_replace({body}, {quoted(_ESCAPE_PATTERN)}, '$1')"


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    return turns.selectExpr(
        "conv_id",
        f"coalesce(bigint(turn), {2**63 - 1}) AS turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    ).selectExpr("*", f"turn div {turns_per_part:d} AS part")


def _minimally_escaped_body() -> str:
    def apply_escape(body: str, escape: tuple[str, str]) -> str:
        return f"replace({body}, {quoted(escape[0])}, {quoted(escape[1])})"

    *candidates, fully_escaped = [
        reduce(apply_escape, ESCAPES[:steps], "text")
        for steps in range(len(ESCAPES) + 1)
    ]
    when_clauses = [
        f"WHEN {parse_turns(f'header || {body} || {_TURN_SUFFIX}')} = array(struct(role, text)) THEN {body}"
        for body in candidates
    ]
    return f"CASE {' '.join(when_clauses)} ELSE {fully_escaped} END"


def _role_to_header(role: str) -> str:
    when_clauses = " ".join(
        f"WHEN '{name}' THEN '{label}'" for name, label in ROLE_HEADERS.items()
    )
    return f"CASE {role} {when_clauses} ELSE '{_CUSTOM_ROLE_PREFIX}' || url_encode({role}) END"


def _header_to_role(header: str) -> str:
    when_clauses = " ".join(
        f"WHEN '{label}' THEN '{name}'" for name, label in ROLE_HEADERS.items()
    )
    return f"CASE {header} {when_clauses} ELSE try_url_decode(substr({header}, {len(_CUSTOM_ROLE_PREFIX) + 1})) END"
