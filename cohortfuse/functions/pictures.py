"""Expressions over pictures: rows with ``n_rows``, ``n_cols`` and ``pixels`` by [row][column].

Lambdas are interpreted, so per-pixel work is left to array functions that compile to plain loops.
"""

TUMOUR_LABEL = 1

# Looking for a value that is certainly absent gives null exactly if the array holds a null.
_HAS_NO_NULL = "array_contains(array_remove(flatten(pixels), 0), 0) IS NOT NULL"

# A whole picture has exactly its declared size and no null anywhere.
IS_VALID_IMAGE = f"""coalesce(n_rows > 0 AND n_cols > 0 AND size(pixels) = n_rows
    AND forall(pixels, line -> size(line) = n_cols) AND {_HAS_NO_NULL}, false)"""


def _count_other_than(picture: str, value: int) -> str:
    return f"bigint(array_size(array_remove(flatten({picture}), {value})))"


def count_labelled_pixels(mask: str) -> str:
    """The pixels of a whole mask that have any label."""
    return _count_other_than(mask, 0)


def count_tumour_pixels(mask: str) -> str:
    return f"(array_size(flatten({mask})) - {_count_other_than(mask, TUMOUR_LABEL)})"


def has_tumour(mask: str) -> str:
    return f"array_contains(flatten({mask}), {TUMOUR_LABEL})"


def _total(values: str) -> str:
    return f"aggregate({values}, 0L, (total, v) -> total + v)"


def pixel_sum(picture: str) -> str:
    return _total(f"flatten({picture})")


def tumour_sum(picture: str, mask: str) -> str:
    """The sum of a picture's values where the mask shows tumour. Rows without any are passed over."""
    in_line = _total(
        f"zip_with(line, labels, (v, label) -> IF(label = {TUMOUR_LABEL}, v, 0))"
    )
    per_line = (
        f"(line, labels) -> IF(array_contains(labels, {TUMOUR_LABEL}), {in_line}, 0)"
    )
    return _total(f"zip_with({picture}, {mask}, {per_line})")
