"""Normalise headers and category values into feature names."""

from collections import Counter
from collections.abc import Iterable

from cohortfuse.functions.sql import literal

# Invalid characters are stripped from feature names, and names at or above the length limit are truncated.
REMOVED_CHARACTERS = "- %/<>()=,:"
NAME_LENGTH_LIMIT = 64
TRUNCATED_LENGTH = 60


def without_removed(header: str) -> str:
    return header.translate(dict.fromkeys(map(ord, REMOVED_CHARACTERS)))


def header_name(header: str) -> str:
    """Convert a CSV header to a feature name."""
    name = "Case_ID" if header == "Case ID" else without_removed(header)
    return (name[:TRUNCATED_LENGTH] if len(name) >= NAME_LENGTH_LIMIT else name).lower()


def raw_indicator_name(prefix: str, category: str) -> str:
    """Return SQL for an indicator name before truncation and lowercasing. ``prefix`` is the sanitised header."""
    return f"concat({prefix}, '_', translate({category}, {literal(REMOVED_CHARACTERS)}, ''))"


def is_too_long(name: str) -> str:
    return f"length({name}) >= {NAME_LENGTH_LIMIT}"


def truncate_and_lower(name: str) -> str:
    return f"lower(IF({is_too_long(name)}, substring({name}, 1, {TRUNCATED_LENGTH}), {name}))"


def deduplicate_column_names(names: Iterable[str]) -> list[str]:
    """Add a suffix to duplicate column names: ".1" for the second occurrence, ".2" for the third, and so on."""
    counts: Counter[str] = Counter()
    deduplicated = []
    for name in names:
        deduplicated.append(f"{name}.{counts[name]}" if counts[name] else name)
        counts[name] += 1
    return deduplicated
