"""Ordinal regression on hashed text features, shared by the quality and toxicity models.

Fitting uses a bounded sample of the rated documents. Spark computes each hashed feature's correlation with the
grade and selects the most predictive ones; only the sample's values for those features are collected. Scoring covers
all documents and needs no shuffle.
"""

from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, expr, greatest, lit, xxhash64

from cohortfuse.llm.arrays import as_bytes, from_bytes
from cohortfuse.llm.cumulative_link import fit_cumulative_link
from cohortfuse.llm.tasks import column, apply_in_slices, slices, text_column
from cohortfuse.runtime import checkpoint
from cohortfuse.sources import files

# With these limits the design matrix takes at most 41 MB.
MAX_EXAMPLES = 20_000
MAX_FEATURES = 512
# Minimum number of examples a feature must occur in to be considered.
_MIN_EXAMPLES = 3
_HASH_FILTER_BITS = 18
_SUM_COLUMNS = (
    "examples",
    "total",
    "squares",
    "base_count",
    "with_level",
    "with_first_step",
)


@dataclass(frozen=True)
class HashedFeatures:
    """A hashed feature extractor for texts.

    ``hashes`` returns the word count of each text, and arrays that hold one 32-bit hash per word.
    ``value`` computes a feature's value from a hash's count in a text, that text's word count, and the hash's base
    rate: its frequency per word in texts of the lowest grade.
    """

    hashes: Callable[[pa.Array], tuple[np.ndarray, list[np.ndarray]]]
    value: Callable[[np.ndarray, np.ndarray, np.ndarray | float], np.ndarray]

    def counts(
        self, texts: pa.Array, hash_filter: np.ndarray | None = None
    ) -> tuple[np.ndarray, ...]:
        """Return each feature's row, hash, count and text length, optionally filtered on the hash's top bits."""
        lengths, feature_groups = self.hashes(texts)
        row_prefixes = np.repeat(np.arange(len(texts)) << 32, lengths)
        keys = []
        for hashes in feature_groups:
            selected = (
                slice(None)
                if hash_filter is None
                else np.flatnonzero(hash_filter.take(hashes >> 32 - _HASH_FILTER_BITS))
            )
            keys.append(row_prefixes[selected] | hashes[selected])
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        return keys >> 32, keys & 0xFFFFFFFF, counts, lengths[keys >> 32]

    def values(
        self, texts: pa.Array, hashes: np.ndarray, base_rates: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the sparse text-by-hash matrix in COO format (rows, columns, values). ``hashes`` must be sorted."""
        hash_filter = np.zeros(1 << _HASH_FILTER_BITS, bool)
        hash_filter[hashes >> 32 - _HASH_FILTER_BITS] = True
        rows, candidate_hashes, counts, lengths = self.counts(texts, hash_filter)
        columns = np.searchsorted(hashes, candidate_hashes).clip(max=len(hashes) - 1)
        is_match = hashes[columns] == candidate_hashes
        return (
            rows[is_match],
            columns[is_match],
            self.value(
                counts[is_match], lengths[is_match], base_rates[columns[is_match]]
            ),
        )


@dataclass(frozen=True)
class OrdinalModel:
    """A model with one weight per hashed feature, shared by all grades, and increasing thresholds between grades."""

    grades: list[float]
    thresholds: list[float]
    hashes: list[int]
    base_rates: list[float]
    weights: list[float]

    def score(self, features: HashedFeatures, text: Column) -> Column:
        """Return a text's latent score, which the thresholds map to grades. A text with no words scores 0."""
        hashes = np.array(self.hashes, np.int64)
        base_rates = np.array(self.base_rates)
        weights = np.array(self.weights)

        def score_batch(texts: pa.Array) -> pa.Array:
            rows, columns, values = features.values(texts, hashes, base_rates)
            return pa.array(
                np.bincount(rows, values * weights[columns], len(texts)), pa.float64()
            )

        return apply_in_slices(score_batch, "double", text)

    def tail_probability(self, score: Column, grade: float) -> Column:
        """Return the probability of ``grade`` or higher, or null if the model was fitted without ratings."""
        num_lower = sum(known_grade < grade for known_grade in self.grades)
        if 0 < num_lower < len(self.grades):
            return 1 / (1 + exp(self.thresholds[num_lower - 1] - score))
        return lit(float(num_lower == 0) if self.grades else None).cast("double")

    def expected_grade(self, score: Column) -> Column:
        """Return the expected grade, or null if the model was fitted without ratings."""
        increments = np.diff(self.grades, prepend=0).tolist()
        terms = [
            increment * self.tail_probability(score, grade)
            for increment, grade in zip(increments, self.grades)
        ]
        return reduce(add, terms) if terms else lit(None).cast("double")

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OrdinalModel":
        return cls(**files.read_json(spark, path))


def sample_rated_examples(
    documents: DataFrame,
    ratings: DataFrame,
    grade: str,
    doc_id: str,
    text: str,
    max_examples: int,
) -> DataFrame:
    """Return the ``text`` and ``grade`` of at most ``max_examples`` ratings, sampled by a hash of the document id.

    Ratings are excluded if their id is null or unknown, or their grade is null or not finite. A document with several
    grades yields one example per grade. Duplicate ratings count once, and a duplicate id uses its minimum text.
    """
    texts = documents.select(
        column(doc_id).cast("long").alias("id"), column(text).alias("text")
    )
    labels = ratings.select(
        column(doc_id).cast("long").alias("id"),
        column(grade).cast("double").alias("grade"),
    )
    valid_labels = (
        labels.filter("abs(grade) < double('inf')")
        .distinct()
        .join(texts.select("id").distinct(), "id")
    )
    sampled_labels = valid_labels.orderBy(xxhash64("id"), "id", "grade").limit(
        max_examples
    )
    examples = texts.join(broadcast(sampled_labels), "id")
    return checkpoint(
        examples.groupBy("id", "grade").agg(F.min(text_column("text")).alias("text"))
    )


def fit_ordinal(
    examples: DataFrame,
    features: HashedFeatures,
    max_features: int,
    lasso: float,
    ridge: float,
    only_positive: bool = False,
) -> OrdinalModel:
    """Fit a model to the output of ``sample_rated_examples``. With fewer than two distinct grades it has no weights."""
    grades = examples.select("grade").toArrow()["grade"].to_numpy()
    distinct_grades = np.unique(grades)
    if len(distinct_grades) < 2:
        return OrdinalModel(distinct_grades.tolist(), [], [], [], [])
    hashes, base_rates = _select_features(
        examples, features, grades, max_features, only_positive
    )
    featurize = partial(_design_rows, features, hashes, base_rates)
    rows = examples.mapInArrow(featurize, "id long, grade double, row binary").toArrow()
    rows = rows.sort_by([("id", "ascending"), ("grade", "ascending")])
    design_matrix = (
        as_bytes(rows["row"].combine_chunks())[0]
        .view(np.float32)
        .reshape(len(rows), len(hashes))
    )
    levels = np.searchsorted(distinct_grades, rows["grade"].to_numpy())
    weights, thresholds = fit_cumulative_link(
        design_matrix, levels, lasso, ridge, only_positive
    )
    active_params = (
        values[weights != 0].tolist() for values in (hashes, base_rates, weights)
    )
    return OrdinalModel(distinct_grades.tolist(), thresholds.tolist(), *active_params)


def _select_features(
    examples: DataFrame,
    features: HashedFeatures,
    grades: np.ndarray,
    max_features: int,
    only_positive: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and the base rates of the features most predictive of the grade.

    Features are ranked by their correlation with the grade's level, or with whether the grade is above the lowest.
    """
    distinct_grades, levels = np.unique(grades, return_inverse=True)
    ranks = np.arange(len(distinct_grades))
    contrasts = [
        (values - values[levels].mean()) / values[levels].std()
        for values in (ranks, ranks.clip(max=1))
    ]
    schema = "hash long, " + ", ".join(f"{name} double" for name in _SUM_COLUMNS)
    partial_sums = examples.mapInArrow(
        partial(_feature_sums, features, distinct_grades, contrasts), schema
    )
    sums = partial_sums.groupBy("hash").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
    # These are correlations up to a constant factor, rounded so that summation order does not break ties.
    norm_expr = f"sqrt(greatest(squares - total * total / {len(grades)}, 1e-9))"
    correlations = [
        expr(f"float({name} / {norm_expr})")
        for name in ("with_level", "with_first_step")
    ]
    relevance = greatest(*(correlations if only_positive else map(F.abs, correlations)))
    top_features = (
        sums.filter(f"examples >= {_MIN_EXAMPLES}")
        .orderBy(relevance.desc(), "hash")
        .limit(max_features)
    )
    hashes, base_counts = (
        top_features.select("hash", "base_count").toArrow().sort_by("hash").columns
    )

    word_count = apply_in_slices(
        lambda texts: pa.array(features.hashes(texts)[0]), "long", col("text")
    )
    (base_word_count,) = (
        examples.filter(col("grade") == distinct_grades.item(0))
        .select(F.sum(word_count))
        .first()
    )
    return hashes.to_numpy(), base_counts.to_numpy() / max(base_word_count, 1)


def _feature_sums(
    features: HashedFeatures,
    grades: np.ndarray,
    contrasts: list[np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in (batch[rows] for rows in slices(batch["text"])):
            rows, hashes, counts, lengths = features.counts(chunk["text"])
            values = features.value(counts, lengths, 0.0)
            levels = np.searchsorted(grades, chunk["grade"].to_numpy())[rows]
            hashes, hash_indices = np.unique(hashes, return_inverse=True)
            terms = (
                counts > 0,
                values,
                values**2,
                counts * (levels == 0),
                *(values * contrast[levels] for contrast in contrasts),
            )
            sums = [
                np.bincount(hash_indices, term).astype(np.float64) for term in terms
            ]
            yield pa.record_batch([hashes, *sums], ["hash", *_SUM_COLUMNS])


def _design_rows(
    features: HashedFeatures,
    hashes: np.ndarray,
    base_rates: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in (batch[rows] for rows in slices(batch["text"])):
            rows, columns, values = features.values(chunk["text"], hashes, base_rates)
            design_matrix = np.zeros((len(chunk), len(hashes)), np.float32)
            design_matrix[rows, columns] = values
            packed_rows = from_bytes(
                design_matrix.ravel(),
                4 * len(hashes) * np.arange(len(chunk) + 1),
                pa.binary(),
            )
            yield pa.record_batch(
                {"id": chunk["id"], "grade": chunk["grade"], "row": packed_rows}
            )
