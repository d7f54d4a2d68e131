"""Queries for tumour shape, intensity and texture features."""

import time

from pyspark.sql import DataFrame, SparkSession

from cohortfuse.functions.sql import array_of
from cohortfuse.jobs.imaging import ConversionSettings, ingest_imaging, ingest_volumes
from cohortfuse.operators.radiomics import (
    cooccurrence,
    counters,
    firstorder,
    sizes,
    tones,
)
from cohortfuse.operators.radiomics.axes import compute_axis_features
from cohortfuse.operators.radiomics.diameters import diameter_features
from cohortfuse.operators.radiomics.lesions import find_lesions
from cohortfuse.operators.radiomics.mesh import mesh_features
from cohortfuse.operators.radiomics.region import (
    compute_level_ranges,
    summarise_regions,
    filter_tumour_region,
)
from cohortfuse.operators.radiomics.tiles import OFFSET_COLUMNS, TileCounts
from cohortfuse.runtime import new_folder
from cohortfuse.schemas import PROVENANCE_COLUMNS, RADIOMIC_FAMILIES
from cohortfuse.sources.feature_group import FeatureGroup
from cohortfuse.sources.tables import read_scans, read_table, read_volumes
from cohortfuse.sources.volumes import VolumeStore

# Select expressions for an imaging record: one column per shape feature and one array per remaining family.
_RECORD = (
    "bigint(diagnostics_voxel_count) AS diagnostics_voxel_count",
    *RADIOMIC_FAMILIES["shape"],
    *(
        f"{array_of(names)} AS original_{family}"
        for family, names in RADIOMIC_FAMILIES.items()
        if family != "shape"
    ),
    *PROVENANCE_COLUMNS,
    "eventtime",
)


def _load_region(spark: SparkSession, tables: str) -> DataFrame:
    return filter_tumour_region(read_table(spark, tables, "ct_voxels"))


def _load_region_and_volumes(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    return _load_region(spark, tables), read_table(spark, tables, "ct_volumes")


def _pairs(region_df: DataFrame) -> DataFrame:
    return cooccurrence.build_triangular_matrices(
        TileCounts.of(region_df, [counters.count_pairs]),
        compute_level_ranges(region_df),
    )


def _build_glrlm(region_df: DataFrame) -> DataFrame:
    return sizes.build_run_length_matrices(
        TileCounts.of(region_df, [counters.count_runs]).saved(),
        compute_level_ranges(region_df),
    )


def _build_glszm(region_df: DataFrame) -> DataFrame:
    return sizes.build_size_zone_matrices(
        TileCounts.of(region_df, [counters.count_zones]).saved(),
        compute_level_ranges(region_df),
    )


def _build_gldm(region_df: DataFrame) -> DataFrame:
    return sizes.build_dependence_matrices(
        TileCounts.of(region_df, [counters.count_dependence]),
        compute_level_ranges(region_df),
    )


def _build_ngtdm(region_df: DataFrame) -> DataFrame:
    return tones.build_tone_matrices(
        TileCounts.of(region_df, [counters.count_tones]),
        compute_level_ranges(region_df),
    )


def radiomics_feature_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the stacked volumes into a new imaging feature group and return its records (107 features each)."""
    group = FeatureGroup(spark, new_folder(spark, "imaging-group"))
    ingest_volumes(*read_volumes(spark, tables), group, time.time())
    return group.read().selectExpr("subject", *_RECORD)


def _ingest_roster(
    spark: SparkSession, tables: str, settings: ConversionSettings
) -> DataFrame:
    output_dir = new_folder(spark, "imaging")
    roster_df = read_table(spark, tables, "imaging_roster")
    store = VolumeStore(spark, f"{output_dir}/volumes")
    group = FeatureGroup(spark, f"{output_dir}/group")
    ingest_imaging(
        roster_df, *read_scans(spark, tables), store, group, time.time(), settings
    )
    return group.read().selectExpr("subject", "origin AS study_uid", *_RECORD)


def imaging_ingest_job(spark: SparkSession, tables: str) -> DataFrame:
    """Convert the requested subjects' slice files to saved volumes and ingest them into a new imaging feature group."""
    return _ingest_roster(spark, tables, ConversionSettings())


def imaging_ingest_padded(spark: SparkSession, tables: str) -> DataFrame:
    """Run the imaging ingest job with frames matched to slices by z position, which aligns cropped segmentations."""
    return _ingest_roster(spark, tables, ConversionSettings(alignment="height"))


def mask_lesions(spark: SparkSession, tables: str) -> DataFrame:
    """Return the lesions (connected components) of each mask, to identify fragmented masks."""
    return find_lesions(_load_region(spark, tables))


def radiomics_shape_axes(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each tumour's voxel volume, principal axis lengths, elongation and flatness."""
    region_df, volumes_df = _load_region_and_volumes(spark, tables)
    return compute_axis_features(summarise_regions(region_df), volumes_df)


def radiomics_shape_diameters(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each tumour's maximum 3D diameter and its maximum 2D diameter per plane orientation."""
    return diameter_features(*_load_region_and_volumes(spark, tables))


def radiomics_shape_mesh(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each tumour's mesh volume, surface area and sphericity."""
    return mesh_features(*_load_region_and_volumes(spark, tables))


def radiomics_firstorder(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the 18 first-order intensity statistics for each tumour."""
    return firstorder.firstorder_features(*_load_region_and_volumes(spark, tables))


def grey_level_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Count each tumour's voxels by grey level, the basis of all texture features."""
    return firstorder.compute_grey_level_histogram(_load_region(spark, tables))


def approx_intensity_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate intensity percentiles per tumour for low-cost screening."""
    return firstorder.estimate_percentiles(_load_region(spark, tables))


def glcm_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Build each tumour's GLCM: counts of neighbouring grey-level pairs by direction."""
    return cooccurrence.build_symmetric_matrices(_pairs(_load_region(spark, tables)))


def radiomics_glcm_moments(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the 16 moment-based GLCM features: contrast, correlation, cluster and homogeneity measures."""
    return cooccurrence.compute_cooccurrence_features(
        _pairs(_load_region(spark, tables)), information=False
    )


def radiomics_glcm_information(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the 8 GLCM features based on entropy, energy and maximal correlation."""
    return cooccurrence.compute_cooccurrence_features(
        _pairs(_load_region(spark, tables)), moments=False
    )


def glrlm_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Build each tumour's GLRLM: run counts by direction, grey level and run length."""
    glrlm_df = _build_glrlm(_load_region(spark, tables))
    return glrlm_df.selectExpr(
        "subject", *OFFSET_COLUMNS, "level", "int(size) AS run_length", "n AS n_runs"
    )


def radiomics_glrlm(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the 16 run-length (GLRLM) features."""
    return sizes.compute_size_features(
        _build_glrlm(_load_region(spark, tables)), "glrlm"
    )


def glszm_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Build each tumour's GLSZM: connected zone counts by grey level and zone size."""
    return _build_glszm(_load_region(spark, tables)).selectExpr(
        "subject", "level", "size AS zone_size", "n AS n_zones"
    )


def radiomics_glszm(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the 16 size-zone (GLSZM) features."""
    return sizes.compute_size_features(
        _build_glszm(_load_region(spark, tables)), "glszm"
    )


def gldm_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Build each tumour's GLDM: voxel counts by grey level and dependence (1 + same-level neighbours)."""
    gldm_df = _build_gldm(_load_region(spark, tables))
    return gldm_df.selectExpr(
        "subject", "level", "int(size) AS dependence", "n AS n_voxels"
    )


def radiomics_gldm(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the 14 dependence (GLDM) features."""
    return sizes.compute_size_features(_build_gldm(_load_region(spark, tables)), "gldm")


def ngtdm_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Build each tumour's NGTDM: the sum of absolute differences from the neighbourhood mean, by grey level."""
    return _build_ngtdm(_load_region(spark, tables)).selectExpr(
        "subject", "level", "n AS n_voxels", "s AS difference_sum"
    )


def radiomics_ngtdm(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the 5 neighbouring grey-tone difference (NGTDM) features."""
    return tones.compute_tone_features(_build_ngtdm(_load_region(spark, tables)))
