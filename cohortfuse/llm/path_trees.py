"""Chosen-path trees (Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join", 2018).

Each node samples 1 / threshold signature positions on average, and assigns each of its documents to one child per
position, based on the document's MinHash value at that position. Two documents exactly at the similarity threshold
are therefore expected to share one node per level, while less similar pairs share fewer as depth increases.
"""

import math
from itertools import count

import numpy as np
from pyspark.sql import DataFrame

from cohortfuse.llm.shingles import SIGNATURE_LENGTH

# Node sizes are checked every LEVELS_PER_STEP levels, and no node is split beyond LAST_LEVEL.
LEVELS_PER_STEP = 5
LAST_LEVEL = 15
# False negative rate of the signature filter for a pair exactly at the similarity threshold.
_SKETCH_MISS_PROBABILITY = 1e-7


def assign_root_nodes(sketches: DataFrame, num_trees: int, seed: int) -> DataFrame:
    """Assign every row to the root ``node`` of each tree."""
    roots = ", ".join(f"xxhash64({seed}, {tree})" for tree in range(num_trees))
    return sketches.selectExpr("*", f"explode(array({roots})) AS node")


def descend(members: DataFrame, threshold: float) -> DataFrame:
    """Move rows from their ``node`` to its descendants ``LEVELS_PER_STEP`` levels down, based on ``signature``."""
    min_branches, extra_prob = divmod(1 / threshold, 1)
    min_array, max_array = (
        f"array({', '.join(map(str, range(int(min_branches) + extra)))})"
        for extra in (0, 1)
    )
    branches_expr = f"IF(pmod(node, 1000000) < {round(extra_prob * 1_000_000)}, {max_array}, {min_array})"
    minhash_expr = f"substring(signature, 2 * int(pmod(xxhash64(node, branch), {SIGNATURE_LENGTH})) + 1, 2)"
    for _ in range(LEVELS_PER_STEP):
        exploded = members.selectExpr("*", f"explode({branches_expr}) AS branch")
        members = exploded.selectExpr(
            "* EXCEPT (node, branch)", f"xxhash64(node, branch, {minhash_expr}) AS node"
        )
    return members


def miss_probability(threshold: float, num_trees: int, level: int) -> float:
    """Return the probability that a pair exactly at the threshold shares no node at ``level`` in any tree."""
    min_branches, extra_prob = divmod(1 / threshold, 1)
    match_rate = np.arange(SIGNATURE_LENGTH + 1) / SIGNATURE_LENGTH
    survival_prob = 1.0
    for _ in range(level - 1):
        survival_prob = 1 - (1 - match_rate * survival_prob) ** min_branches * (
            1 - extra_prob * match_rate * survival_prob
        )
    # All documents share the roots, so assume that each root has only the minimum number of branches.
    return float(
        _match_count_distribution(threshold)
        @ (1 - match_rate * survival_prob) ** (min_branches * num_trees)
    )


def trees_for_recall(threshold: float, recall: float) -> int:
    """Return the minimum number of trees that achieves ``recall`` at the last level for a pair at the threshold."""
    if not (0.3 <= threshold <= 1 and 0 < recall <= 0.999999):
        raise ValueError(
            "The threshold must be from 0.3 to 1, and the recall above 0 and at most 0.999999."
        )
    return next(
        num_trees
        for num_trees in count(1)
        if miss_probability(threshold, num_trees, LAST_LEVEL) <= 1 - recall
    )


def min_signature_matches(threshold: float) -> int:
    """Return the number of MinHash values that must match before the full shingle sets are compared."""
    return int(
        np.searchsorted(
            np.cumsum(_match_count_distribution(threshold)), _SKETCH_MISS_PROBABILITY
        )
    )


def _match_count_distribution(similarity: float) -> np.ndarray:
    """Return the binomial distribution of the number of matching MinHash values in two signatures."""
    counts = range(SIGNATURE_LENGTH + 1)
    return np.array(
        [
            math.comb(SIGNATURE_LENGTH, n)
            * similarity**n
            * (1 - similarity) ** (SIGNATURE_LENGTH - n)
            for n in counts
        ]
    )
