"""Queries on CT slice files, segmentations and the volumes built from them."""

import time

from pyspark.sql import DataFrame, SparkSession

from cohortfuse.functions.pictures import count_tumour_pixels, tumour_sum
from cohortfuse.jobs.imaging import (
    align_studies,
    convert_roster,
    convert_subjects,
    ingest_imaging,
    validate_studies,
)
from cohortfuse.operators.imaging import catalogue, inspection, screening, stacking
from cohortfuse.operators.imaging.catalogue import STUDY
from cohortfuse.operators.records import populated_count_expr
from cohortfuse.runtime import new_folder
from cohortfuse.schemas import RADIOMIC_FEATURES, SPACING
from cohortfuse.sources.feature_group import FeatureGroup
from cohortfuse.sources.nifti import write_nifti
from cohortfuse.sources.overlays import write_overlays
from cohortfuse.sources.tables import read_scans, read_table, read_volumes
from cohortfuse.sources.volumes import VolumeStore

_REGION_STATS = (
    f"{count_tumour_pixels('mask')} AS n_region",
    f"{tumour_sum('pixels', 'mask')} AS region_sum",
)


def _load_selected_studies(spark: SparkSession, tables: str) -> DataFrame:
    files, frames = read_scans(spark, tables)
    headers = screening.file_headers(files)
    return screening.choose_studies(
        headers, screening.Screening.of(headers, frames).studies()
    )


def scan_file_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile each subject's file listing against the roster without opening any files."""
    return catalogue.file_manifest(
        read_table(spark, tables, "scan_files"),
        read_table(spark, tables, "imaging_roster"),
    )


def study_catalogue(spark: SparkSession, tables: str) -> DataFrame:
    """Count the CT slice and segmentation files per subject and study."""
    return catalogue.study_catalogue(read_table(spark, tables, "scan_files"))


def segmentation_slice_match(spark: SparkSession, tables: str) -> DataFrame:
    """Return the CT slices referenced by each study's segmentation, numbered by z position."""
    slices = screening.match_slices(
        screening.file_headers(read_table(spark, tables, "scan_files"))
    )
    return slices.select(*STUDY, "slice_no", "ref_no", "sop_uid", "file_path", "pos_z")


def study_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Check that each study has a valid CT and segmentation pair. Rejected studies are quarantined."""
    return validate_studies(
        *read_scans(spark, tables), new_folder(spark, "study-validation")
    )


def study_selection(spark: SparkSession, tables: str) -> DataFrame:
    """Select each subject's first valid study and report whether its mask is empty."""
    selected_studies = _load_selected_studies(spark, tables)
    return selected_studies.select(
        "subject", "outcome", "study_uid", "n_studies", "n_valid", "n_unreadable"
    )


def volume_geometry(spark: SparkSession, tables: str) -> DataFrame:
    """Report the dimensions and spacing of each subject's volume, and whether its slices are evenly spaced."""
    return (
        _load_selected_studies(spark, tables)
        .filter("outcome = 'ok'")
        .select(*STUDY, *screening.GEOMETRY)
    )


def segmentation_mask_check(spark: SparkSession, tables: str) -> DataFrame:
    """Check each segmentation for an empty mask, malformed frames and unexpected labels."""
    return screening.check_masks(read_table(spark, tables, "seg_frames"))


def imaging_convert_job(spark: SparkSession, tables: str) -> DataFrame:
    """Build and save each subject's volume and mask, and return the saved voxels."""
    store = VolumeStore(spark, new_folder(spark, "volumes"))
    convert_subjects(*read_scans(spark, tables), store)
    return stacking.voxels(store.slices())


def imaging_run_status(spark: SparkSession, tables: str) -> DataFrame:
    """Convert the scans of the subjects on the roster and return each subject's status."""
    roster = read_table(spark, tables, "imaging_roster")
    store = VolumeStore(spark, new_folder(spark, "volumes"))
    return convert_roster(roster, *read_scans(spark, tables), store).select(
        "subject", "status", "reason", "n_files"
    )


def mask_align_padded(spark: SparkSession, tables: str) -> DataFrame:
    """Save each valid study with its mask aligned by z position and zero-padded; return one row per slice."""
    slices = align_studies(
        *read_scans(spark, tables), new_folder(spark, "padded"), stacking.pair_by_height
    )
    return slices.selectExpr(*STUDY, "slice_no", "frame_no", *_REGION_STATS)


def mask_align_by_uid(spark: SparkSession, tables: str) -> DataFrame:
    """Save each frame with the slice it references by UID, and flag mismatches with positional alignment."""
    frames = align_studies(
        *read_scans(spark, tables),
        new_folder(spark, "placed"),
        stacking.place_frames_by_uid,
    )
    position_match_expr = "coalesce(slice_no = stacked_no, false) AS in_step"
    return frames.selectExpr(
        *STUDY,
        "frame_no",
        "slice_no",
        "stacked_no",
        position_match_expr,
        *_REGION_STATS,
    )


def mask_diagnostics(spark: SparkSession, tables: str) -> DataFrame:
    """Report each volume's intensity range and its tumour's size, bounding box and centroid."""
    return inspection.mask_diagnostics(read_table(spark, tables, "ct_voxels"))


def mask_overlay_planes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the voxels of the three orthogonal planes through each mask's centroid."""
    return inspection.centre_planes(read_table(spark, tables, "ct_voxels"))


def mask_overlay_pictures(spark: SparkSession, tables: str) -> DataFrame:
    """Write one PNG per subject with its mask overlaid on three CT views, and list the files."""
    return write_overlays(*read_volumes(spark, tables), new_folder(spark, "overlays"))


def volume_file_export(spark: SparkSession, tables: str) -> DataFrame:
    """Write each subject's volume and mask as NIfTI files, and list them with their checksums."""
    return write_nifti(*read_volumes(spark, tables), new_folder(spark, "nifti"))


def imaging_files_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run imaging ingestion, writing each requested subject's NIfTI files, overlay and a record that references them.

    Returns the subjects with output files, along with the file geometry, checksums and a summary of any feature record.
    """
    output_dir = new_folder(spark, "imaging-files")
    roster = read_table(spark, tables, "imaging_roster")
    store = VolumeStore(spark, f"{output_dir}/volumes")
    group = FeatureGroup(spark, f"{output_dir}/imaging")
    subjects = ingest_imaging(
        roster,
        *read_scans(spark, tables),
        store,
        group,
        time.time(),
        viewer_folder=output_dir,
    )
    records = group.read()
    records = records.selectExpr(
        "*", f"{populated_count_expr(records, RADIOMIC_FEATURES)} AS n_features"
    )
    return (
        subjects.filter("image_path IS NOT NULL")
        .join(records, "subject", "left")
        .selectExpr(
            *(*STUDY, "nx", "ny", "nz", *SPACING, "image_crc32", "mask_crc32"),
            "coalesce(imagename, image_path) AS imagename",
            "coalesce(maskname, mask_path) AS maskname",
            "picture_path",
            "n_features IS NOT NULL AS recorded",
            "bigint(diagnostics_voxel_count) AS diagnostics_voxel_count",
            "n_features",
        )
    )
