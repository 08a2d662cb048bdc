"""Row-level expressions, built as composable Spark SQL strings for `selectExpr`, `where` and `agg`.

Only built-in functions are used, so all rows are processed in the JVM.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns for methods that don't accept SQL strings, such as `agg`."""
    return [expr(expression) for expression in expressions]


def quoted(text: str) -> str:
    """Return `text` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(number: float) -> str:
    """Return a SQL double literal that preserves the exact floating-point value."""
    return f"double('{float(number)!r}')"


def evaluate_once(expression: str, alias: str) -> str:
    """Alias an expression so it is evaluated once per row, even if downstream filters reference it.

    Predicate pushdown inlines an ordinary alias into every filter, which repeats expensive parsing.
    Spark does not inline a generator's output.
    """
    return f"explode(array({expression})) AS {alias}"
