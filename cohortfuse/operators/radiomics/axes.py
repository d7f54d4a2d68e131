"""Tumour volume and principal axis features, using the covariance of voxel positions."""

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from cohortfuse.functions.sql import array_of, aliased_columns
from cohortfuse.operators.radiomics.region import select_valid_spacings
from cohortfuse.schemas import AXES

# Eigenvalues below this fraction of the largest are floating-point noise from a planar or linear region.
RELATIVE_TOLERANCE = 1e-6

_FEATURES = {
    "voxelvolume": "n_voxels * sx * sy * sz",
    "majoraxislength": "4 * sqrt(rising[2])",
    "minoraxislength": "4 * sqrt(rising[1])",
    "leastaxislength": "4 * sqrt(rising[0])",
    "elongation": "sqrt(try_divide(rising[1], rising[2]))",
    "flatness": "sqrt(try_divide(rising[0], rising[2]))",
}


def _ascending_eigenvalues(matrices: pa.Array) -> pa.Array:
    eigenvalues = np.linalg.eigvalsh(matrices.flatten().to_numpy().reshape(-1, 3, 3))
    eigenvalues[eigenvalues < RELATIVE_TOLERANCE * eigenvalues[:, 2:]] = 0.0
    return pa.ListArray.from_arrays(
        np.arange(len(eigenvalues) + 1) * 3, eigenvalues.ravel()
    )


def compute_axis_features(summary: DataFrame, volumes: DataFrame) -> DataFrame:
    """Compute voxel volume, the three axis lengths, elongation and flatness from the region summary."""
    covariance_mm2 = array_of(
        f"{min(a, b)}{max(a, b)} * s{a} * s{b}" for a, b in product(AXES, AXES)
    )
    return (
        summary.join(select_valid_spacings(volumes), "subject")
        .withColumn(
            "rising",
            arrow_udf(_ascending_eigenvalues, "array<double>")(expr(covariance_mm2)),
        )
        .select("subject", *aliased_columns(_FEATURES, prefix="original_shape_"))
    )
