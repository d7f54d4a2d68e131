"""Feature standardisation using the population standard deviation.

MLlib's scaler is not used because it divides by the sample standard deviation and zeroes out constant features.
"""

from dataclasses import dataclass
from itertools import repeat

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cohortfuse.functions.sql import array_of, aliased_columns
from cohortfuse.operators.basics import create_local_dataframe
from cohortfuse.operators.model.design import FeatureSet

# Give constant features an exact mean and a std of exactly 0, avoiding floating-point summation error.
_STATISTICS = {
    "n": "count(*)",
    "mean": "IF(min(value) = max(value), min(value), avg(value))",
    "std": "IF(min(value) = max(value), 0D, stddev_pop(value))",
}


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and standard deviation over ``n`` cases. A scaler fitted on no cases is a no-op."""

    n: int
    means: list[float]
    stds: list[float]

    @classmethod
    def fit(cls, cases: DataFrame) -> "Scaler":
        values = cases.selectExpr("posexplode(features) AS (place, value)")
        rows = sorted(
            values.groupBy("place").agg(*aliased_columns(_STATISTICS)).collect()
        )
        return cls(
            rows[0].n if rows else 0,
            [row.mean for row in rows],
            [row.std for row in rows],
        )

    @property
    def divisors(self) -> list[float]:
        """Per-feature divisors. Constant features are only centred, which preserves deviations in unseen cases."""
        return [std or 1.0 for std in self.stds]

    def transform(self, cases: DataFrame) -> DataFrame:
        if not self.n:
            return cases
        means, divisors = (
            array_of(f"{value!r}D" for value in values)
            for values in (self.means, self.divisors)
        )
        return cases.withColumn(
            "features",
            expr(f"transform(features, (v, i) -> (v - {means}[i]) / {divisors}[i])"),
        )

    def statistics(self, spark: SparkSession, features: FeatureSet) -> DataFrame:
        rows = zip(
            features.names,
            features.modalities,
            repeat(self.n),
            self.means,
            self.stds,
            self.divisors,
        )
        return create_local_dataframe(
            spark,
            list(rows),
            "feature string, modality string, n bigint, mean double, std double, divisor double",
        )
