"""The outcome model: fixed-order features are standardised, projected by PCA and scored by gradient-boosted trees."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cohortfuse.functions.metrics import THRESHOLD, prediction
from cohortfuse.operators.datasets import ALL_MODALITIES
from cohortfuse.operators.model.components import RETAINED_VARIANCE, Components
from cohortfuse.operators.model.design import FeatureSet
from cohortfuse.operators.model.scaler import Scaler
from cohortfuse.operators.records import Stores
from cohortfuse.runtime import checkpoint

# Boosting runs one job per tree level, so tasks must be large enough to amortise their startup overhead.
CASES_PER_BOOSTING_TASK = 10_000
# Once the task count reaches ``boosting_tasks``, tasks grow to this size before more are added.
MAX_CASES_PER_BOOSTING_TASK = 500_000


@dataclass(frozen=True)
class TrainingSettings:
    """Training settings. The scaler and PCA are fitted on the ``fit_on`` subsets; the trees always use train.

    The fitted trees depend on how cases are partitioned. For reproducibility, ``boosting_tasks`` is therefore set
    explicitly, like the seed, rather than derived from the cluster size.
    """

    n_trees: int = 50
    learning_rate: float = 0.1
    max_depth: int = 6
    min_leaf_cases: int = 5
    kept_variance: float = RETAINED_VARIANCE
    fit_on: Sequence[str] = ("train",)
    keep_leakage: bool = False
    seed: int = 0
    data_type: str = ALL_MODALITIES
    boosting_tasks: int = 64

    def features_of(self, stores: Stores) -> FeatureSet:
        return FeatureSet.of(stores, self.keep_leakage, data_type=self.data_type)

    def fitted_cases(self, cases: DataFrame) -> DataFrame:
        return cases.filter(col("subset").isin(*self.fit_on))


@dataclass(frozen=True)
class Projection:
    """The fitted preprocessing (scaling and PCA) that turns a case's features into classifier input."""

    features: FeatureSet
    scaler: Scaler
    components: Components

    @classmethod
    def fit(
        cls,
        cases: DataFrame,
        features: FeatureSet,
        retained_variance: float = RETAINED_VARIANCE,
    ) -> "Projection":
        scaler = Scaler.fit(cases)
        return cls(
            features,
            scaler,
            Components.fit(scaler.transform(cases), features, retained_variance),
        )

    @property
    def n_components(self) -> int:
        return len(self.components.variances)

    def transform(self, cases: DataFrame) -> DataFrame:
        """Replace ``features`` with principal component ``scores``."""
        return self.components.project(self.scaler.transform(cases))


@dataclass(frozen=True)
class OutcomeModel:
    """A fitted projection and classifier for scoring cases from their features."""

    projection: Projection
    trees: GBTClassificationModel

    def score(self, cases: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Replace ``features`` with ``probability`` and ``prediction``. Supports batch and streaming input."""
        return self.score_projected(self.projection.transform(cases), threshold)

    def score_projected(
        self, projected: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        passthrough_columns = [name for name in projected.columns if name != "scores"]
        scored = self.trees.transform(_with_feature_vectors(projected))
        scored = scored.select(
            *passthrough_columns, vector_to_array("probability")[1].alias("probability")
        )
        return scored.selectExpr(
            "*", f"{prediction('probability', threshold)} AS prediction"
        )

    def loss_by_tree(self, projected: DataFrame) -> list[float]:
        """Return the mean log loss of labelled cases after each tree. MLlib reports twice the standard loss."""
        return [
            loss / 2
            for loss in self.trees.evaluateEachIteration(
                _with_feature_vectors(projected)
            )
        ]


def _with_feature_vectors(projected: DataFrame) -> DataFrame:
    """Add ``scores`` as an MLlib ``vector``. With no components, use a constant so trees learn only class priors."""
    return projected.withColumn(
        "vector", array_to_vector(expr("IF(size(scores) = 0, array(0D), scores)"))
    )


def fit_gbt_classifier(
    train: DataFrame, settings: TrainingSettings
) -> GBTClassificationModel:
    """Fit GBTs on ``scores`` and ``label``. Cases are partitioned and sorted by ID, so input order has no effect."""
    n_cases = train.count()
    if not n_cases:
        raise ValueError("There are no labelled cases to train on")
    n_tasks = max(
        min(n_cases / CASES_PER_BOOSTING_TASK, settings.boosting_tasks),
        n_cases / MAX_CASES_PER_BOOSTING_TASK,
    )
    repartitioned = train.repartition(
        math.ceil(n_tasks), "case_id"
    ).sortWithinPartitions("case_id")
    classifier = GBTClassifier(
        featuresCol="vector",
        lossType="logistic",
        maxIter=settings.n_trees,
        stepSize=settings.learning_rate,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf_cases,
        seed=settings.seed,
    )
    return classifier.fit(
        _with_feature_vectors(repartitioned).select("label", "vector")
    )


def fit_model(
    cases: DataFrame, features: FeatureSet, settings: TrainingSettings
) -> tuple[OutcomeModel, DataFrame]:
    """Fit on cases with a ``subset`` column, returning the model and all projected cases."""
    projection = Projection.fit(
        settings.fitted_cases(cases), features, settings.kept_variance
    )
    projected = checkpoint(projection.transform(cases))
    return (
        OutcomeModel(
            projection,
            fit_gbt_classifier(projected.filter("subset = 'train'"), settings),
        ),
        projected,
    )
