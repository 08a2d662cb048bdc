"""SQL expressions for the schema's column validation rules: `not_null`, `length`, `type` and `range`."""

from collections.abc import Callable, Iterable
from operator import attrgetter

from skyledger.functions import quoted
from skyledger.schema import Field

# Accepted string format for each type. Leading and trailing spaces are allowed.
_TYPE_PATTERNS = {
    "int": r"[+-]?[0-9]+",
    "bigint": r"[+-]?[0-9]+",
    "decimal": r"[+-]?[0-9]+(\.[0-9]+)?",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?",
}

_by_name = attrgetter("name")


def violated_rule(field: Field, value: str, *, as_text: bool = False) -> str:
    """Get the name of the rule that `value` violates, or null. With `as_text`, also validate its string format."""
    cases = [(f"{value} IS NULL", "'not_null'" if field.required else "string(NULL)")]
    if field.max_length is not None:
        cases.append((f"length({value}) > {field.max_length}", "'length'"))
    if field.type != "string":
        if as_text:
            pattern = quoted(rf"\A *{_TYPE_PATTERNS[field.type.partition('(')[0]]} *\z")
            cases.append((f"{value} NOT RLIKE {pattern}", "'type'"))
        cases.append(
            (
                f"{cast_to_field_type(field, value)} IS NULL",
                "'type'" if field.type == "timestamp_ntz" else "'range'",
            )
        )
    return (
        "CASE "
        + " ".join(f"WHEN {condition} THEN {rule}" for condition, rule in cases)
        + " END"
    )


def cast_to_field_type(field: Field, value: str) -> str:
    """Cast `value` to the field's type, or null if the cast fails. Decimals are rounded half away from zero."""
    return f"try_cast({value} AS {field.type})"


def first_fault(
    fields: Iterable[Field],
    get_expr: Callable[[Field], str] = _by_name,
    *,
    as_text: bool = False,
) -> str:
    """Get a row's first violation in `fields`, formatted as `column: rule`, or null if there is none."""
    violations = [
        f"'{field.name}: ' || {violated_rule(field, get_expr(field), as_text=as_text)}"
        for field in fields
    ]
    return f"coalesce({', '.join(violations)})"


def verdicts(
    fields: Iterable[Field],
    get_expr: Callable[[Field], str] = _by_name,
    *,
    as_text: bool = False,
) -> str:
    """Build an array of per-field validation results: `column_name`, violated `rule` (null if valid) and `value`."""
    structs = [
        f"struct('{field.name}' AS column_name, {violated_rule(field, get_expr(field), as_text=as_text)} AS rule, "
        f"coalesce(string({get_expr(field)}), '') AS value)"
        for field in fields
    ]
    return f"array({', '.join(structs)})"
