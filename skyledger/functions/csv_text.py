"""SQL expressions for strict parsing and formatting of individual CSV records.

A field either contains no quotes or is enclosed in double quotes, with inner quotes doubled. Only an unquoted
empty field is null, and whitespace is preserved. `from_csv` is unsuitable because it silently repairs invalid quoting.
"""

from collections.abc import Iterable

from skyledger.functions import quoted
from skyledger.schema import Field

_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_RECORD = quoted(rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z")
_FIELD_AND_COMMA = quoted(f"({_FIELD}),")
_NEEDS_QUOTES = quoted(r'[",\r\n]|\A\z')


def split_record(record: str) -> str:
    """Split a record into fields, preserving their quotes. Evaluates to null if the quoting is malformed."""
    return f"""CASE WHEN NOT contains({record}, '"') THEN split({record}, ',')
        WHEN {record} RLIKE {_RECORD} THEN regexp_extract_all({record} || ',', {_FIELD_AND_COMMA}) END"""


def unquote(field: str) -> str:
    """Unquote and unescape a field from `split_record`."""
    inner = f"substr({field}, 2, length({field}) - 2)"
    return f"""CASE WHEN startswith({field}, '"') THEN replace({inner}, '""', '"')
        WHEN {field} <> '' THEN {field} END"""


def has_odd_quotes(line: str) -> str:
    """Check whether a line has an unmatched opening or closing quote."""
    return f"""(octet_length({line}) - octet_length(replace({line}, '"'))) % 2 = 1"""


def has_unescaped_quote(line: str) -> str:
    """Check whether a line that starts inside a quoted field has an unescaped quote that closes it."""
    return f"""contains(replace({line}, '""'), '"')"""


def join_record(field_exprs: Iterable[str]) -> str:
    """Join fields into a CSV record. Fields must already be quoted where necessary."""
    fields = [f"coalesce({expression}, '')" for expression in field_exprs]
    return f"concat_ws(',', {', '.join(fields)})"


def quote_if_needed(text: str) -> str:
    """Quote and escape a field only if it is empty or contains a comma, quote or line break."""
    return f"""if({text} RLIKE {_NEEDS_QUOTES}, '"' || replace({text}, '"', '""') || '"', {text})"""


def format_csv_value(field: Field) -> str:
    """Format a typed column as a CSV string. Timestamps have either zero or six fractional digits."""
    text = f"string({field.name})"
    if field.type == "timestamp_ntz":
        return f"if(contains({text}, '.'), rpad({text}, instr({text}, '.') + 6, '0'), {text})"
    return text
