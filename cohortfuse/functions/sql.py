"""Quote and escape identifiers and values taken from data for safe use in SQL strings."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name as an identifier, even if it contains dots, quotes or line breaks.

    The parser treats "${...}" as a variable. Inserting an unset variable, which the parser removes, prevents this.
    """
    return "`" + name.replace("`", "``").replace("${", "$${cohortfuse.unset}{") + "`"


def literal(text: str) -> str:
    """Quote text as a SQL string literal, escaping dollar signs to prevent variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def literals(values: Iterable[str]) -> str:
    """Format strings as comma-separated SQL literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def array_of(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def aliased_columns(expressions: Mapping[str, str], prefix: str = "") -> list[Column]:
    """Convert a name-to-expression mapping into aliased columns for ``select`` and ``agg``."""
    return [
        expr(f"{expression} AS {quoted(prefix + name)}")
        for name, expression in expressions.items()
    ]


def evaluate_once(expression: str) -> str:
    """Evaluate an expensive expression once per row.

    Catalyst inlines a plain projection into every filter that references it, but does not inline a generator.
    """
    return f"explode(array({expression}))"
