"""Convert slice files to stored volumes and extract imaging records from them.

An invalid file, study or subject yields a row with a failure reason instead of raising, so it cannot fail the batch.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cohortfuse.functions.sql import aliased_columns
from cohortfuse.operators.imaging import stacking
from cohortfuse.operators.imaging.inspection import centre_planes_of_slices
from cohortfuse.operators.imaging.screening import (
    Screening,
    choose_studies,
    file_headers,
)
from cohortfuse.operators.radiomics.features import build_imaging_records
from cohortfuse.operators.radiomics.region import filter_tumour_region
from cohortfuse.operators.skew import broadcast_or_salted_join, prefilter_by_keys
from cohortfuse.runtime import checkpoint, run_concurrently
from cohortfuse.schemas import SPACING
from cohortfuse.sources import dicom
from cohortfuse.sources.feature_group import FeatureGroup
from cohortfuse.sources.files import scratch_folder
from cohortfuse.sources.nifti import write_nifti_from_slices
from cohortfuse.sources.overlays import write_planes
from cohortfuse.sources.tables import save_table
from cohortfuse.sources.volumes import (
    PARTITION_COLUMNS,
    VolumeStore,
    prepare_partitioned_write,
    build_locator_sql,
)

_REASON = (
    "CASE WHEN outcome != 'ok' THEN outcome WHEN NOT has_tumour THEN 'no_label_1' END"
)
_STATUS = "CASE WHEN reason IS NULL THEN 'completed' WHEN reason = 'no_files' THEN 'skipped' ELSE 'failed' END"


@dataclass(frozen=True)
class ConversionSettings:
    """Volume conversion settings.

    ``alignment`` sets how mask frames are matched to slices: by 'order', 'height' or 'uid'.
    ``waves`` is the number of subject batches. More batches lose less work on interruption but need more file scans.
    ``retry`` reprocesses subjects that failed or had no files, for example after new files arrive.
    """

    alignment: str = "order"
    waves: int = 1
    retry: bool = False


def decode_dicom(
    spark: SparkSession, folder: str, output: str
) -> tuple[DataFrame, DataFrame]:
    """Decode per-subject DICOM folders into a table at ``output``, and return the file and frame DataFrames.

    Files that could not be fully decoded are listed with the failure reason in ``output/_reports/quarantine``.
    """
    decoded = save_table(
        dicom.read_dicom(spark, folder), output, partition_by=["is_frame"]
    )
    failed_files = dicom.get_file_statuses(decoded).filter(
        "status IN ('header_only', 'rejected')"
    )
    failed_files.write.parquet(f"{output}/_reports/quarantine")
    return dicom.split_decoded(decoded)


def validate_studies(files: DataFrame, frames: DataFrame, output: str) -> DataFrame:
    """Judge every study, and write those that fail to ``output/rejected_studies``."""
    studies = Screening.of(file_headers(files), frames).studies()
    validation_results = checkpoint(
        studies.select("subject", "study_uid", "verdict", "n_slices", "n_frames")
    )
    validation_results.filter("verdict != 'ok'").write.parquet(
        f"{output}/rejected_studies"
    )
    return validation_results


def convert_subjects(
    files: DataFrame,
    frames: DataFrame,
    store: VolumeStore,
    subjects: DataFrame | None = None,
    headers: DataFrame | None = None,
    alignment: str = ConversionSettings.alignment,
) -> None:
    """Stack and save volumes for the given distinct subjects (default: all), and record each subject's outcome.

    Other subjects' files and frames are filtered out during the scan, before any pixel data is processed.
    Pass a materialised ``file_headers(files)`` as ``headers`` to avoid an extra scan of the pixel data.
    """
    if subjects is not None:
        files = prefilter_by_keys(files, subjects)
    headers = file_headers(files) if headers is None else headers
    if subjects is not None:
        headers = broadcast_or_salted_join(
            headers, subjects, "subject", spread_by="study_uid"
        )
        frames = prefilter_by_keys(
            frames, headers.filter("modality = 'SEG'").select("file_path")
        )
    screening = Screening.of(headers, frames).kept()
    outcomes = choose_studies(headers, stacking.aligned_studies(screening, alignment))
    if subjects is not None:
        outcomes = subjects.join(outcomes, "subject", "left").fillna(
            {"outcome": "no_files", "n_files": 0}
        )
    outcomes = checkpoint(
        outcomes.selectExpr("*", f"{_REASON} AS reason").selectExpr(
            "*", f"{_STATUS} AS status"
        )
    )
    selected = outcomes.filter("outcome = 'ok'")
    slices = stacking.with_pictures(
        stacking.ALIGNMENTS[alignment](screening, selected), selected, files, frames
    )
    store.save(outcomes, slices)


def convert_roster(
    roster: DataFrame,
    files: DataFrame,
    frames: DataFrame,
    store: VolumeStore,
    settings: ConversionSettings = ConversionSettings(),
) -> DataFrame:
    """Convert requested subjects that have no recorded outcome, and return the outcomes of all requested subjects."""
    pending = requested = roster.select("subject").distinct()
    is_new_store = store.save_count() == 0
    if not is_new_store:
        processed = (
            store.subjects().filter("status = 'completed'")
            if settings.retry
            else store.subjects()
        )
        pending = checkpoint(requested.join(processed, "subject", "left_anti"))
    for batch in range(settings.waves):
        subjects = (
            pending
            if settings.waves == 1
            else pending.filter(f"pmod(crc32(subject), {settings.waves}) = {batch}")
        )
        if is_new_store or not subjects.isEmpty():
            convert_subjects(
                files, frames, store, subjects, alignment=settings.alignment
            )
    return store.subjects().join(requested, "subject", "left_semi")


def ingest_imaging(
    roster: DataFrame,
    files: DataFrame,
    frames: DataFrame,
    store: VolumeStore,
    group: FeatureGroup,
    run_time: float,
    settings: ConversionSettings = ConversionSettings(),
    viewer_folder: str | None = None,
) -> DataFrame:
    """Convert the requested subjects, append records for completed ones not yet in the group, and return all outcomes.

    If ``viewer_folder`` is set, volumes are also exported there and the result includes the ``export_volumes`` columns.
    Records reference the exported files, falling back to a store locator that ``read_by_locator`` can read.
    """
    subjects = checkpoint(convert_roster(roster, files, frames, store, settings))
    paths = {
        "image_name": build_locator_sql("pixels"),
        "mask_name": build_locator_sql("mask"),
    }
    if viewer_folder:
        subjects = subjects.join(
            export_volumes(store, viewer_folder, subjects), "subject", "left"
        )
        paths = {
            f"{kind}_name": f"coalesce({kind}_path, {paths[f'{kind}_name']})"
            for kind in ("image", "mask")
        }
    completed = subjects.filter("status = 'completed'")
    if group.has_records():
        completed = completed.join(
            group.read().select("subject").distinct(), "subject", "left_anti"
        )
    volumes = checkpoint(
        completed.select(
            "subject", "slice_load", "study_uid", *SPACING, *aliased_columns(paths)
        )
    )
    if not (group.has_records() and volumes.isEmpty()):
        voxels = stacking.voxels(
            store.slices(volumes, with_tumour_only=True), tumour_only=True
        )
        origins = volumes.selectExpr("subject", "study_uid AS origin")
        group.append_run(
            _extract_imaging_features(voxels, volumes).join(origins, "subject"),
            run_time,
        )
    return subjects


def _extract_imaging_features(voxels: DataFrame, volumes: DataFrame) -> DataFrame:
    """Build imaging records, materialising the small subset of tumour voxels once for all feature families."""
    with scratch_folder(voxels.sparkSession, "region") as temp_path:
        return build_imaging_records(
            save_table(filter_tumour_region(voxels), temp_path), volumes
        )


def ingest_volumes(
    voxels: DataFrame, volumes: DataFrame, group: FeatureGroup, run_time: float
) -> None:
    """Append a record for each stacked volume that contains a tumour. Reruns are idempotent.

    Volumes without a tumour are listed in the group's ``volumes_without_region`` report.
    """
    records = _extract_imaging_features(voxels, volumes)
    subjects = volumes.select("subject").union(voxels.select("subject")).distinct()
    without_tumour = subjects.join(records, "subject", "left_anti").selectExpr(
        "subject", "'no_label_1' AS reason"
    )
    run_concurrently(
        voxels.sparkSession,
        lambda: group.append_run(records, run_time),
        lambda: group.add_to_report("volumes_without_region", without_tumour, run_time),
    )


def export_volumes(
    store: VolumeStore, output: str, subjects: DataFrame | None = None
) -> DataFrame:
    """Export stored volumes for viewers: NIfTI files to ``CT-Nifti`` and ``CT-SEG``, and overlays to ``PNG``.

    ``subjects`` is an optional subset of ``store.subjects()``. Returns file paths and volume CRCs for each subject.
    """
    volumes = (store.subjects() if subjects is None else subjects).filter(
        "outcome = 'ok'"
    )
    slices = store.slices(volumes)
    nifti_files, overlays = run_concurrently(
        store.spark,
        lambda: write_nifti_from_slices(slices, volumes, output),
        lambda: write_planes(centre_planes_of_slices(slices), volumes, f"{output}/PNG"),
    )
    pivot_exprs = {
        f"{kind}_{suffix}": f"max(IF(kind = '{kind}', {column}, NULL))"
        for kind in ("image", "mask")
        for suffix, column in (("path", "file_path"), ("crc32", "data_crc32"))
    }
    overlays = overlays.selectExpr("subject", "file_path AS picture_path")
    return (
        nifti_files.groupBy("subject")
        .agg(*aliased_columns(pivot_exprs))
        .join(overlays, "subject", "left")
    )


def align_studies(
    files: DataFrame, frames: DataFrame, output: str, align_fn: stacking.Pairing
) -> DataFrame:
    """Write and return the aligned slices and masks of all valid studies, including those not selected."""
    screening = Screening.of(file_headers(files), frames).kept()
    valid_studies = checkpoint(screening.studies().filter("verdict = 'ok'"))
    slices = stacking.with_pictures(
        align_fn(screening, valid_studies), valid_studies, files, frames
    )
    return save_table(
        prepare_partitioned_write(slices), output, PARTITION_COLUMNS
    ).drop(*PARTITION_COLUMNS)
