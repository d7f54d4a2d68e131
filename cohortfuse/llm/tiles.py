"""Pairwise comparison within groups of any size, using bounded tasks and without materialising the pairs.

A group's *home* rows are compared with each other and with its replicas (rows copied from other groups); replicas are
not compared with each other. Both are hash-partitioned into blocks. A *tile* pairs one block of home rows, its
*inner* rows, with one other block.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortfuse.operators.connected import label_components
from cohortfuse.operators.skew import broadcast_or_salted_join

_PAIRS_PER_BATCH = 1 << 18


def replicate_to_tiles(
    df: DataFrame, group_col: str, capacity: int, weight_expr: str = "1"
) -> DataFrame:
    """Replicate rows so that each candidate pair is compared in one tile. Requires ``id`` and a boolean ``home``.

    Adds ``tile``, a struct key with a ``diagonal`` field, and ``is_inner``. Inner rows must be compared with the other
    rows in their tile, and in a diagonal tile also with each other. ``capacity`` is the target total weight per block.
    """
    block_counts_df = df.groupBy(group_col).agg(
        expr(f"ceil(sum(IF(home, {weight_expr}, 0)) / {capacity}) AS _homes"),
        expr(
            f"greatest(ceil(sum(IF(home, 0, {weight_expr})) / {capacity}), 1) AS _guests"
        ),
    )
    # The first replica block has a null index and goes to the diagonal tiles, so a small group needs only one tile.
    own_block = "IF(home, pmod(xxhash64(id), _homes), _homes - 1 + nullif(pmod(xxhash64(id), _guests), 0))"
    other_blocks = "sequence(0L, _homes - 1 + IF(home, _guests - 1, 0))"
    key_fields = "least(_own, _other) AS low, greatest(_own, _other) AS high, coalesce(_own = _other, true) AS diagonal"
    return (
        broadcast_or_salted_join(
            df, block_counts_df.filter("_homes > 0"), group_col, spread_by="id"
        )
        .selectExpr("*", f"{own_block} AS _own", f"explode({other_blocks}) AS _other")
        .selectExpr(
            "*",
            f"struct({group_col}, {key_fields}) AS tile",
            "home AND _own <= _other AS is_inner",
        )
        .drop(group_col, "home", "_homes", "_guests", "_own", "_other")
    )


def link_tile(
    weights: np.ndarray,
    n_inner: int,
    is_diagonal: bool,
    match_pairs: Callable[[slice, slice], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each tile row's component label (lowest connected row index) and the total weight of its neighbours.

    The ``n_inner`` inner rows must come first. ``match_pairs`` returns the pairwise match mask for two row slices.
    """
    n_rows = len(weights)
    labels = np.arange(n_rows)
    degrees = np.zeros(n_rows, np.int64)
    step = max(1, _PAIRS_PER_BATCH // n_rows)
    for start in range(0, n_inner, step):
        rows = slice(start, min(start + step, n_inner))
        cols = slice(start + 1 if is_diagonal else n_inner, n_rows)
        src, dst = np.nonzero(match_pairs(rows, cols))
        src, dst = src + rows.start, dst + cols.start
        src, dst = src[src < dst], dst[src < dst]
        np.add.at(degrees, src, weights[dst])
        np.add.at(degrees, dst, weights[src])
        needs_merge = labels[src] != labels[dst]
        labels = label_components(
            n_rows, labels[src[needs_merge]], labels[dst[needs_merge]]
        )[labels]
    return labels, degrees
