"""A stratified split into train, validation and test with exact sizes."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortfuse.functions.sql import literal
from cohortfuse.operators.skew import with_running_total

SUBSETS = ("train", "validation", "test")
TEST_SHARE = Fraction(1, 5)
VALIDATION_SHARE = Fraction(1, 10)


def _stratified_sample_sizes(class_sizes: list[int], fraction: Fraction) -> list[int]:
    """Return sample sizes for labels 0 and 1, preserving class proportions and rounding the total up."""
    sample_size = math.ceil(sum(class_sizes) * fraction)
    n_positives = (
        round(Fraction(sample_size * class_sizes[1], sum(class_sizes)))
        if sample_size
        else 0
    )
    return [sample_size - n_positives, n_positives]


def stratified_split(
    cases: DataFrame,
    seed: int = 0,
    test_fraction: Fraction = TEST_SHARE,
    validation_fraction: Fraction = VALIDATION_SHARE,
) -> DataFrame:
    """Add ``subset`` to rows with a unique ``case_id`` and a ``label`` of 0 or 1.

    The test set is sampled first, and validation is a fraction of the remainder. Each class is ordered by a seeded
    hash of the ID. Only IDs are ranked, to find the cutoff for each class and subset; rows are then compared with
    those four cutoffs, so features are never shuffled. ``cases`` is scanned several times and should be cheap to read.
    """
    counts = dict(cases.groupBy("label").count().collect())
    class_sizes = [counts.get(0, 0), counts.get(1, 0)]
    test_sizes = _stratified_sample_sizes(class_sizes, test_fraction)
    validation_sizes = _stratified_sample_sizes(
        [size - n_test for size, n_test in zip(class_sizes, test_sizes)],
        validation_fraction,
    )
    subset_by_cutoff = {
        (label, test_sizes[label] + validation_sizes[label]): "validation"
        for label in (0, 1)
    }
    subset_by_cutoff |= {(label, test_sizes[label]): "test" for label in (0, 1)}

    hash_expr = f"xxhash64({seed}L, case_id)"
    hashed_ids = cases.selectExpr("label", "case_id", f"{hash_expr} AS lot")
    ranked = with_running_total(
        hashed_ids, ["label"], ["lot", "case_id"], "shiftright(lot, 50)", "1", "place"
    )
    is_cutoff = " OR ".join(
        f"label = {label} AND place = {rank}" for label, rank in subset_by_cutoff
    )
    branches = [
        f"""WHEN label = {cutoff.label} AND ({hash_expr} < {cutoff.lot} OR {hash_expr} = {cutoff.lot}
            AND case_id <= {literal(cutoff.case_id)}) THEN '{subset_by_cutoff[cutoff.label, cutoff.place]}'"""
        for cutoff in sorted(
            ranked.filter(is_cutoff).collect(), key=lambda row: row.place
        )
    ]
    subset_expr = (
        f"CASE {' '.join(branches)} ELSE 'train' END" if branches else "'train'"
    )
    return cases.withColumn("subset", expr(subset_expr))


def subset_sizes(cases: DataFrame) -> dict[str, int]:
    return dict.fromkeys(SUBSETS, 0) | dict(cases.groupBy("subset").count().collect())
