"""Tests for failure isolation and restarts in the imaging jobs. Each edge-case subject is named after its one fault."""

import re
from bisect import bisect_left, bisect_right

import pytest

from cohortfuse.jobs import imaging
from cohortfuse.operators import skew
from cohortfuse.operators.basics import create_local_dataframe
from cohortfuse.operators.imaging import stacking
from cohortfuse.operators.imaging.catalogue import numbered_subjects
from cohortfuse.operators.imaging.inspection import centre_planes
from cohortfuse.operators.imaging.screening import Screening, file_headers
from cohortfuse.operators.imaging.stacking import voxels
from cohortfuse.plans import imaging_sql
from cohortfuse.plans.imaging import mask_align_by_uid
from cohortfuse.plans.radiomics import approx_intensity_percentiles
from cohortfuse.schemas import GROUP_SCHEMAS
from cohortfuse.sources.feature_group import FeatureGroup
from cohortfuse.sources.tables import read_scans, read_table, read_volumes
from cohortfuse.sources.volumes import VolumeStore, read_by_locator
from tests.compare import assert_same_rows, get_formatted_plan, run_sql

SUBJECTS_BY_OUTCOME = {
    "ok": "none repeated_refs ten_frames late_no_spacing resent equal_heights odd_frames two_segs empty late_mask",
    "no_ct": "no_ct",
    "no_seg": "no_seg",
    "bad_frames": "no_frames broken_frame mixed_frames",
    "no_refs": "no_refs null_refs",
    "few_matched": "one_match",
    "bad_slices": "broken_slice null_pixel mixed_slices no_spacing",
    "resolution": "resolution",
    "few_slices": "nine_matches",
}


def test_validation_classifies_and_quarantines_invalid_studies(
    spark, odd_tables, tmp_path
):
    studies = imaging.validate_studies(*read_scans(spark, odd_tables), str(tmp_path))
    expected = {
        (subject, verdict)
        for verdict, subjects in SUBJECTS_BY_OUTCOME.items()
        for subject in subjects.split()
    }
    assert expected <= set(studies.select("subject", "verdict").collect())
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rejected_studies"),
        studies.filter("verdict != 'ok'"),
    )


def test_subject_ids_are_zero_padded_to_three_digits(spark):
    assert [row.subject for row in numbered_subjects(spark, 99, 100).collect()] == [
        "R01-099",
        "R01-100",
    ]
    assert numbered_subjects(spark).count() == 163


def test_restart_converts_only_unfinished_subjects(
    spark, odd_tables, tmp_path, stop_after_write
):
    store = VolumeStore(spark, str(tmp_path))
    inputs = (
        read_table(spark, odd_tables, "imaging_roster"),
        *read_scans(spark, odd_tables),
        store,
    )
    stop_after_write("slices", 1)
    with pytest.raises(RuntimeError, match="stopped"):
        imaging.convert_roster(*inputs, imaging.ConversionSettings(waves=2))
    finished = {row.subject for row in store.subjects().collect()}

    subjects = imaging.convert_roster(*inputs)
    statuses = subjects.select("subject", "status", "reason", "n_files")
    assert_same_rows(statuses, run_sql(imaging_sql.IMAGING_RUN_STATUS, odd_tables))
    assert (
        finished
        == {row.subject for row in subjects.filter("slice_load = 0").collect()}
        != set()
    )
    voxels_sql = f"FROM ({imaging_sql.IMAGING_CONVERT_JOB}) SEMI JOIN imaging_roster USING (subject)"
    assert_same_rows(voxels(store.slices()), run_sql(voxels_sql, odd_tables))
    assert_same_rows(
        voxels(store.slices_of("resent")),
        run_sql(f"{voxels_sql} WHERE subject = 'resent'", odd_tables),
    )
    failed = subjects.filter("status = 'failed'").select(
        "subject", "study_uid", "reason"
    )
    assert_same_rows(store.quarantine(), failed)
    assert {row.reason for row in failed.collect()} == {
        "no_valid_pair",
        "empty_mask",
        "no_label_1",
    }


def test_retry_converts_subjects_with_late_arriving_files(spark, odd_tables, tmp_path):
    store, (files, frames) = VolumeStore(spark, str(tmp_path)), read_scans(
        spark, odd_tables
    )
    roster = create_local_dataframe(
        spark, {"subject": ["none", "resent"]}, "subject string"
    )

    def convert(input_files, retry: bool) -> list:
        subjects = imaging.convert_roster(
            roster, input_files, frames, store, imaging.ConversionSettings(retry=retry)
        )
        return sorted(subjects.select("subject", "status", "slice_load").collect())

    first_run = convert(files.filter("subject != 'resent'"), retry=False)
    assert (
        first_run
        == convert(files, retry=False)
        == [("none", "completed", 0), ("resent", "skipped", 0)]
    )
    assert convert(files, retry=True) == [
        ("none", "completed", 0),
        ("resent", "completed", 1),
    ]


def test_quarantine_entry_is_deduplicated_and_cleared_on_successful_retry(
    spark, odd_tables, tmp_path
):
    store, (files, frames) = VolumeStore(spark, str(tmp_path)), read_scans(
        spark, odd_tables
    )
    roster = create_local_dataframe(spark, {"subject": ["none"]}, "subject string")
    quarantine_counts = []
    for input_files in (
        files.filter("modality = 'CT'"),
        files.filter("modality = 'CT'"),
        files,
    ):
        imaging.convert_roster(
            roster, input_files, frames, store, imaging.ConversionSettings(retry=True)
        )
        quarantine_counts.append(store.quarantine().count())
    assert quarantine_counts == [1, 1, 0]


def test_pixels_are_evaluated_only_for_requested_subjects(spark, odd_tables, tmp_path):
    def add_pixel_guard(df):
        """Make any expression over an unrequested subject's pixels fail the job."""
        return df.selectExpr(
            "* EXCEPT (pixels)",
            "IF(file_path LIKE 'none/%', pixels, raise_error('seen')) pixels",
        )

    store = VolumeStore(spark, str(tmp_path))
    roster = create_local_dataframe(spark, {"subject": ["none"]}, "subject string")
    subjects = imaging.convert_roster(
        roster, *map(add_pixel_guard, read_scans(spark, odd_tables)), store
    )
    assert subjects.first().status == "completed"


def test_large_roster_semi_join_runs_before_pixel_expressions(
    spark, odd_tables, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 0)
    files = read_scans(spark, odd_tables)[0]
    roster = read_table(spark, odd_tables, "imaging_roster").select("subject")
    # A formatted plan lists operator details bottom-up, starting at the scan.
    plan = get_formatted_plan(file_headers(skew.prefilter_by_keys(files, roster)))
    assert plan.index("Join type: LeftSemi") < plan.index("flatten(pixels")


def test_ct_pixels_are_shuffled_once(spark, odd_tables):
    files, frames = read_scans(spark, odd_tables)
    screening = Screening.of(file_headers(files), frames).kept()
    valid = screening.studies().filter("verdict = 'ok'")
    plan = get_formatted_plan(
        stacking.with_pictures(
            stacking.pair_by_order(screening, valid), valid, files, frames
        )
    )
    assert (
        sum(
            "pixels" in exchange for exchange in re.findall(r"Exchange\nInput .*", plan)
        )
        == 1
    )


def test_large_studies_are_aligned_in_chunks(spark, odd_tables, monkeypatch):
    monkeypatch.setattr(stacking, "SLICES_PER_PART", 3)
    assert_same_rows(
        mask_align_by_uid(spark, odd_tables),
        run_sql(imaging_sql.MASK_ALIGN_BY_UID, odd_tables),
    )


def test_incremental_ingestion_appends_only_new_subjects(spark, odd_tables, tmp_path):
    store = VolumeStore(spark, f"{tmp_path}/volumes")
    group = FeatureGroup(spark, f"{tmp_path}/group")
    for run_time, subjects in enumerate(
        [["none", "empty"], ["none", "resent", "resent"], ["none"]]
    ):
        roster = create_local_dataframe(spark, {"subject": subjects}, "subject string")
        imaging.ingest_imaging(
            roster, *read_scans(spark, odd_tables), store, group, run_time
        )
    assert sorted(group.read().select("subject", "eventtime").collect()) == [
        ("none", 0.0),
        ("resent", 1.0),
    ]
    assert [feature["feature_name"] for feature in group.definitions()[1:-1]] == list(
        GROUP_SCHEMAS["imaging"].values
    )
    record = group.read().filter("subject = 'resent'").first()
    slices = store.slices_of("resent")
    assert_same_rows(
        read_by_locator(spark, record.imagename), slices.select("slice_no", "pixels")
    )
    assert_same_rows(
        read_by_locator(spark, record.maskname), slices.select("slice_no", "mask")
    )


@pytest.mark.parametrize(
    ("alignment", "match"),
    [("height", "f.pos_z = s.pos_z"), ("uid", "ref_uid = sop_uid")],
)
def test_padding_keeps_all_slices_and_masks_dropped_by_order_alignment(
    spark, odd_tables, tmp_path, alignment, match
):
    store = VolumeStore(spark, str(tmp_path))
    imaging.convert_subjects(*read_scans(spark, odd_tables), store, alignment=alignment)
    padded_sql = f"""{imaging_sql.STUDIES}
        SELECT s.subject, slice_no, pixels, if(list_distinct(flatten(mask)) != [0], mask, []) AS mask
        FROM slices s SEMI JOIN chosen USING (subject, study_uid)
        LEFT JOIN frames f ON f.subject = s.subject AND f.study_uid = s.study_uid AND {match}
        QUALIFY row_number() OVER (PARTITION BY s.subject, slice_no ORDER BY frame_no) = 1"""
    expected_sql = f"FROM ({padded_sql}) QUALIFY bool_or(len(mask) > 0) OVER (PARTITION BY subject)"
    assert_same_rows(store.slices(), run_sql(expected_sql, odd_tables))
    volumes = {
        row.subject: (row.status, row.nz, row.frames_cut, row.z_uniform)
        for row in store.subjects().collect()
    }
    assert volumes["late_mask"] == ("completed", 11, 1, False)
    assert volumes["ten_frames"] == ("completed", 12, 0, True)
    assert volumes["empty"][0] == volumes["other_labels"][0] == "failed"


def test_mask_centre_is_exact_for_large_coordinates(spark, odd_tables):
    voxels_df = read_volumes(spark, odd_tables)[0]
    planes = centre_planes(voxels_df.withColumn("x", voxels_df.x - 2**61))
    assert_same_rows(
        planes.withColumn("x", planes.x + 2**61),
        run_sql(imaging_sql.MASK_OVERLAY_PLANES, odd_tables),
    )


def test_volumes_without_roi_are_reported(spark, odd_tables, tmp_path):
    group = FeatureGroup(spark, str(tmp_path))
    for _ in range(2):
        imaging.ingest_volumes(*read_volumes(spark, odd_tables), group, run_time=0)
    reported = [
        row.subject for row in group.report("volumes_without_region").read().collect()
    ]
    assert sorted(reported) == ["blank", "no region", "no voxels"]


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables"])
def test_approx_percentiles_are_within_rank_tolerance(spark, request, tables):
    tables = request.getfixturevalue(tables)
    sql = "SELECT subject, list_sort(list(intensity)) AS v FROM ct_voxels WHERE mask_label = 1 GROUP BY 1 ORDER BY 1"
    estimates = sorted(approx_intensity_percentiles(spark, tables).collect())
    for row, values in zip(
        estimates, run_sql(sql, tables)["v"].to_pylist(), strict=True
    ):
        assert (row.n, row.minimum, row.maximum) == (len(values), values[0], values[-1])
        for percentile in (10, 25, 50, 75, 90):
            value = row[f"p{percentile}"]
            tolerance = 0.01 * row.n + 1
            assert value in values
            target_rank = percentile / 100 * row.n
            assert (
                bisect_left(values, value) + 1 - tolerance
                <= target_rank
                <= bisect_right(values, value) + tolerance
            )
