"""SQL expressions for parsing strings and handling missing values."""

from cohortfuse.functions.sql import literals

# Missing-value tokens used in extracts. Matching is exact, so "na" and " NA" are not treated as missing.
MISSING_TOKENS = (
    *(
        "",
        "NA",
        "N/A",
        "n/a",
        "NaN",
        "nan",
        "-NaN",
        "-nan",
        "NULL",
        "null",
        "None",
        "<NA>",
    ),
    *("#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "1.#IND", "1.#QNAN"),
)

# Stricter than a cast, which would also accept "1d", "0x1p3" and "Infinity".
_NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def is_missing(text: str) -> str:
    """Check for null or a missing-value token. The result is never null."""
    return f"({text} IS NULL OR {text} IN ({literals(MISSING_TOKENS)}))"


def missing_to_null(text: str) -> str:
    return f"IF({is_missing(text)}, NULL, {text})"


def finite_or_null(value: str) -> str:
    """Return the value as a double, or null if it is NaN or infinite.

    Modulo infinity preserves finite values and turns the rest into NaN, so the operand is evaluated only once.
    """
    return f"nanvl(({value}) % double('Infinity'), NULL)"


def number(text: str) -> str:
    """Parse decimal or scientific notation as a double, allowing surrounding spaces. Invalid input yields null."""
    return f"IF({text} RLIKE r'{_NUMBER_PATTERN}', {finite_or_null(f'try_cast({text} AS DOUBLE)')}, NULL)"


def integer(text: str) -> str:
    """Parse a 64-bit integer with no decimal point or exponent. Invalid or out-of-range input yields null."""
    return f"IF({text} RLIKE r'{_INTEGER_PATTERN}', try_cast({text} AS BIGINT), NULL)"


def to_numeric(column: str, data_type: str) -> str:
    """Convert a feature column to numeric. Strings are parsed; unparseable and non-finite values become null."""
    if data_type == "string":
        return number(column)
    if data_type == "boolean":
        return f"CAST({column} AS BIGINT)"
    return finite_or_null(column) if data_type in ("double", "float") else column


def ratio(numerator: str, denominator: str) -> str:
    """Divide safely, yielding 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"
