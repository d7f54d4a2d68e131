"""Assemble all 107 radiomic features of each tumour into records for the imaging feature group."""

import json
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from cohortfuse.functions.pictures import TUMOUR_LABEL
from cohortfuse.functions.sql import literal
from cohortfuse.functions.values import finite_or_null
from cohortfuse.operators.radiomics.axes import compute_axis_features
from cohortfuse.operators.radiomics.cooccurrence import (
    compute_cooccurrence_features,
    build_triangular_matrices,
)
from cohortfuse.operators.radiomics.counters import TEXTURE_COUNTERS
from cohortfuse.operators.radiomics.diameters import diameter_features
from cohortfuse.operators.radiomics.firstorder import firstorder_features
from cohortfuse.operators.radiomics.mesh import mesh_features
from cohortfuse.operators.radiomics.region import BIN_WIDTH, summarise_regions
from cohortfuse.operators.radiomics.sizes import (
    build_dependence_matrices,
    build_run_length_matrices,
    compute_size_features,
    build_size_zone_matrices,
)
from cohortfuse.operators.radiomics.tiles import TileCounts
from cohortfuse.operators.radiomics.tones import (
    compute_tone_features,
    build_tone_matrices,
)
from cohortfuse.runtime import checkpoint, run_concurrently
from cohortfuse.schemas import RADIOMIC_FEATURES
from cohortfuse.sources.files import scratch_folder

_SETTINGS = json.dumps(
    {"binWidth": BIN_WIDTH, "distances": [1], "label": TUMOUR_LABEL, "normalize": False}
)


def _checkpoint_concurrently(
    spark: SparkSession, *builders: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Build and checkpoint per-subject DataFrames concurrently, so no single query plan contains them all."""

    def build_and_checkpoint(builder: Callable[[], DataFrame]) -> DataFrame:
        return checkpoint(builder())

    return run_concurrently(
        spark, *(partial(build_and_checkpoint, builder) for builder in builders)
    )


def _compute_summary_and_textures(
    region: DataFrame, volumes: DataFrame
) -> list[DataFrame]:
    """Compute the region summary, then the axis features and five texture families. Textures share one tile scan."""
    spark = region.sparkSession
    with scratch_folder(spark, "tile-counts") as temp_dir:
        save_counts = partial(TileCounts.of(region, TEXTURE_COUNTERS).saved, temp_dir)
        counts, summary = run_concurrently(
            spark, save_counts, partial(checkpoint, summarise_regions(region))
        )
        features = _checkpoint_concurrently(
            spark,
            lambda: compute_cooccurrence_features(
                build_triangular_matrices(counts, summary)
            ),
            lambda: compute_size_features(
                build_size_zone_matrices(counts, summary), "glszm"
            ),
            lambda: compute_size_features(
                build_run_length_matrices(counts, summary), "glrlm"
            ),
            lambda: compute_size_features(
                build_dependence_matrices(counts, summary), "gldm"
            ),
            lambda: compute_tone_features(build_tone_matrices(counts, summary)),
            lambda: compute_axis_features(summary, volumes),
        )
    return [summary, *features]


def build_imaging_records(region: DataFrame, volumes: DataFrame) -> DataFrame:
    """Build one record per subject in ``region``. Features that are undefined for a subject are null.

    ``volumes`` provides each subject's spacing, ``image_name`` and ``mask_name``. ``region`` is scanned once per
    group of features, so it should be materialised to avoid recomputing a long lineage.
    """
    spark = region.sparkSession
    untiled_extractors = (diameter_features, firstorder_features, mesh_features)
    summary_and_textures, untiled_features = run_concurrently(
        spark,
        partial(_compute_summary_and_textures, region, volumes),
        partial(
            _checkpoint_concurrently,
            spark,
            *(partial(extractor, region, volumes) for extractor in untiled_extractors),
        ),
    )
    tables = [
        *summary_and_textures,
        *untiled_features,
        volumes.select("subject", "image_name", "mask_name"),
    ]
    records = reduce(
        lambda joined, table: joined.join(table, "subject", "left"), tables
    ).selectExpr(
        "subject",
        f"{literal(_SETTINGS)} AS diagnostics_configuration_settings",
        "double(n_voxels) AS diagnostics_voxel_count",
        "'(' || array_join(box::array<string>, ', ') || ')' AS diagnostics_bbox",
        *(f"{finite_or_null(name)} AS {name}" for name in RADIOMIC_FEATURES),
        "image_name AS imagename",
        "mask_name AS maskname",
    )
    return checkpoint(records)
