"""DuckDB equivalents of the slice file and volume queries."""

from cohortfuse.plans.common_sql import expand_template, finite

_HAS_COMPLETE_PIXELS = """coalesce(n_rows > 0 AND n_cols > 0 AND len(pixels) = n_rows
    AND len([r FOR r IN pixels IF len(r) = n_cols AND list_count(r) = n_cols]) = n_rows, false)"""

STUDIES = f"""
WITH images AS (SELECT *, {_HAS_COMPLETE_PIXELS} AS whole FROM scan_files WHERE file_path LIKE '%.dcm' AND study_uid IS NOT NULL),
catalogue AS (
    SELECT subject, study_uid, (row_number() OVER (PARTITION BY subject ORDER BY study_uid))::INT AS study_no,
        count(*) FILTER (modality = 'CT') AS n_ct, count(DISTINCT sop_uid) FILTER (modality = 'CT') AS n_ct_uids,
        count(*) FILTER (modality = 'SEG') AS n_seg, count(*) - n_ct - n_seg AS n_other,
        min(file_path) FILTER (modality = 'SEG') AS seg_path
    FROM images GROUP BY 1, 2),
refs AS (
    SELECT subject, study_uid, unnest(range(len(ref_uids)))::INT AS ref_no, unnest(ref_uids) AS sop_uid
    FROM images WHERE file_path IN (SELECT seg_path FROM catalogue)),
winners AS (
    SELECT * FROM images WHERE modality = 'CT'
    QUALIFY row_number() OVER (PARTITION BY subject, study_uid, sop_uid ORDER BY file_path DESC) = 1),
slices AS (
    SELECT *, (row_number() OVER (PARTITION BY subject, study_uid ORDER BY pos_z, ref_no) - 1)::INT AS slice_no
    FROM refs JOIN winners USING (subject, study_uid, sop_uid) WHERE isfinite(pos_z)),
frames AS (
    SELECT subject, study_uid, frame_no, ref_uid, pos_z, n_rows, n_cols, pixels AS mask, {_HAS_COMPLETE_PIXELS} AS whole,
        (row_number() OVER (PARTITION BY file_path ORDER BY frame_no) - 1)::INT AS place
    FROM seg_frames JOIN catalogue ON seg_path = file_path),
studies AS (
    SELECT subject, study_uid, coalesce(s.n, 0) AS n_slices, coalesce(f.n, 0) AS n_frames,
        CASE WHEN n_ct = 0 THEN 'no_ct' WHEN n_seg = 0 THEN 'no_seg'
            WHEN f.n IS NULL OR NOT f.sound OR len(f.sizes) > 1 THEN 'bad_frames'
            WHEN r.n IS NULL THEN 'no_refs' WHEN n_slices < 2 THEN 'few_matched'
            WHEN NOT s.sound OR len(s.sizes) > 1 THEN 'bad_slices' WHEN s.sizes != f.sizes THEN 'resolution'
            WHEN n_slices < 10 OR n_frames < 10 THEN 'few_slices' ELSE 'ok' END AS verdict
    FROM catalogue
    LEFT JOIN (SELECT subject, study_uid, count(*) AS n FROM refs GROUP BY 1, 2) r USING (subject, study_uid)
    LEFT JOIN (SELECT subject, study_uid, count(*) AS n, list(DISTINCT [n_rows, n_cols]) AS sizes,
        bool_and(whole) AS sound FROM frames GROUP BY 1, 2) f USING (subject, study_uid)
    LEFT JOIN (SELECT subject, study_uid, count(*) AS n, list(DISTINCT [n_rows, n_cols]) AS sizes,
        bool_and(whole AND (slice_no > 0 OR {finite("px_row")} + {finite("px_col")} IS NOT NULL)) AS sound
        FROM slices GROUP BY 1, 2) s USING (subject, study_uid)),
valid AS (SELECT *, least(n_slices, n_frames)::INT AS nz FROM studies WHERE verdict = 'ok'),
chosen AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY subject ORDER BY study_uid) = 1),
stacked AS (
    SELECT subject, (cell // n_cols)::INT AS x, (cell % n_cols)::INT AS y, slice_no AS z, intensity, mask_label
    FROM (SELECT subject, slice_no, s.n_cols, unnest(range(s.n_rows * s.n_cols)) AS cell,
            unnest(flatten(pixels)) AS intensity, unnest(flatten(mask)) AS mask_label
        FROM chosen JOIN slices s USING (subject, study_uid) JOIN frames USING (subject, study_uid)
        WHERE place = slice_no)),
subjects AS (
    SELECT subject, CASE WHEN study_uid IS NULL THEN 'no_valid_pair'
            WHEN subject IN (SELECT subject FROM stacked WHERE mask_label != 0) THEN 'ok'
            ELSE 'empty_mask' END AS outcome,
        study_uid, coalesce(n_studies, 0) AS n_studies, coalesce(n_valid, 0) AS n_valid, n_unreadable, n_files
    FROM (SELECT subject, count(*) AS n_files,
        count(*) FILTER (file_path LIKE '%.dcm' AND study_uid IS NULL) AS n_unreadable FROM scan_files GROUP BY 1)
    LEFT JOIN (SELECT subject, count(*) AS n_studies, count(*) FILTER (verdict = 'ok') AS n_valid
        FROM studies GROUP BY 1) USING (subject)
    LEFT JOIN chosen USING (subject)),
converted AS (SELECT subject, study_uid FROM subjects WHERE outcome = 'ok')"""

_REGION_STATS = """coalesce(len([v FOR v IN flatten(mask) IF v = 1]), 0) AS n_region,
    CASE WHEN slice_no IS NOT NULL THEN
        coalesce(list_sum([v[1] FOR v IN list_zip(flatten(pixels), flatten(mask)) IF v[2] = 1]), 0)::BIGINT
    END AS region_sum"""

SCAN_FILE_MANIFEST = """
SELECT subject, subject IN (SELECT subject FROM imaging_roster) AS requested, count(file_path) AS n_files,
    count(*) FILTER (dcm) AS n_dcm, coalesce(sum(size_bytes) FILTER (dcm), 0)::BIGINT AS dcm_bytes,
    count(*) FILTER (dcm AND size_bytes = 0) AS n_empty,
    count(DISTINCT regexp_extract(file_path, '(?s)^(.*)/', 1)) FILTER (dcm) AS n_folders,
    max(arrived_at) FILTER (dcm) AS last_arrival
FROM (SELECT subject FROM scan_files UNION SELECT subject FROM imaging_roster)
LEFT JOIN (SELECT *, file_path LIKE '%.dcm' AS dcm FROM scan_files) USING (subject) GROUP BY 1"""

STUDY_CATALOGUE = f"{STUDIES} SELECT * FROM catalogue"

SEGMENTATION_SLICE_MATCH = f"""{STUDIES}
SELECT subject, study_uid, slice_no, ref_no, sop_uid, file_path, pos_z FROM slices"""

STUDY_VALIDATION = (
    f"{STUDIES} SELECT subject, study_uid, verdict, n_slices, n_frames FROM studies"
)

STUDY_SELECTION = f"{STUDIES} SELECT * EXCLUDE (n_files) FROM subjects"

VOLUME_GEOMETRY = f"""{STUDIES}
SELECT * EXCLUDE (heights), heights[2] - heights[1] AS sz,
    list_bool_and([abs(heights[k + 1] - heights[k] - (heights[2] - heights[1])) <= 0.001 FOR k IN range(1, nz)])
        AS z_uniform
FROM (SELECT subject, study_uid, n_rows AS nx, n_cols AS ny, nz, (n_slices - nz)::INT AS slices_cut,
        (n_frames - nz)::INT AS frames_cut, first(px_row ORDER BY slice_no) AS sx,
        first(px_col ORDER BY slice_no) AS sy, list(pos_z ORDER BY slice_no) AS heights
    FROM converted JOIN chosen USING (subject, study_uid) JOIN slices USING (subject, study_uid) GROUP BY ALL)"""

IMAGING_CONVERT_JOB = (
    f"{STUDIES} SELECT * FROM stacked SEMI JOIN converted USING (subject)"
)

IMAGING_RUN_STATUS = f"""{STUDIES}
SELECT subject, CASE WHEN reason = 'no_files' THEN 'skipped' WHEN reason IS NULL THEN 'completed' ELSE 'failed' END
    AS status, reason, coalesce(n_files, 0) AS n_files
FROM (SELECT *, CASE WHEN n_files IS NULL THEN 'no_files' WHEN outcome != 'ok' THEN outcome
        WHEN subject NOT IN (SELECT subject FROM stacked WHERE mask_label = 1) THEN 'no_label_1' END AS reason
    FROM (SELECT DISTINCT subject FROM imaging_roster) LEFT JOIN subjects USING (subject))"""

MASK_ALIGN_PADDED = f"""{STUDIES}
SELECT subject, study_uid, slice_no, frame_no, {_REGION_STATS}
FROM valid JOIN slices USING (subject, study_uid) LEFT JOIN frames USING (subject, study_uid, pos_z)
QUALIFY row_number() OVER (PARTITION BY subject, study_uid, slice_no ORDER BY frame_no) = 1"""

MASK_ALIGN_BY_UID = f"""{STUDIES}
SELECT subject, study_uid, frame_no, slice_no, CASE WHEN place < n_slices THEN place END AS stacked_no,
    coalesce(slice_no = place, false) AS in_step, {_REGION_STATS}
FROM valid JOIN frames USING (subject, study_uid)
LEFT JOIN (SELECT subject, study_uid, sop_uid AS ref_uid, slice_no, pixels FROM slices)
    USING (subject, study_uid, ref_uid)
QUALIFY row_number() OVER (PARTITION BY subject, study_uid, frame_no ORDER BY slice_no) = 1"""

SEGMENTATION_MASK_CHECK = f"""
SELECT file_path, count(DISTINCT frame_no) AS n_frames, count(*) FILTER (v IS NULL) AS n_broken,
    count(*) FILTER (v = 1) AS n_tumour_pixels, count(*) FILTER (v NOT IN (0, 1)) AS n_other_pixels,
    count(DISTINCT frame_no) FILTER (v != 0) AS n_marked_frames, min(frame_no) FILTER (v != 0) AS first_marked,
    max(frame_no) FILTER (v != 0) AS last_marked, max(v) AS max_label, n_marked_frames = 0 AS is_empty
FROM (SELECT file_path, frame_no, unnest(CASE WHEN {_HAS_COMPLETE_PIXELS} THEN flatten(pixels) ELSE [NULL] END) AS v FROM seg_frames)
GROUP BY 1"""

MASK_DIAGNOSTICS = f"""
SELECT subject, n_voxels, image_min, image_max, image_mean, n_region, n_other_labels, box.* EXCLUDE (subject)
FROM (SELECT subject, count(*) AS n_voxels, min(intensity) AS image_min, max(intensity) AS image_max,
    avg(intensity) AS image_mean, count(*) FILTER (mask_label = 1) AS n_region,
    count(*) FILTER (mask_label NOT IN (0, 1)) AS n_other_labels FROM ct_voxels GROUP BY 1)
LEFT JOIN (SELECT subject, {expand_template("min(@) AS @_min", "xyz")}, {expand_template("max(@) - min(@) + 1 AS @_size", "xyz")},
    {expand_template("avg(@) AS @_centre", "xyz")} FROM ct_voxels WHERE mask_label = 1 GROUP BY 1) box USING (subject)"""

MASK_OVERLAY_PLANES = expand_template(
    """SELECT subject, '@' AS axis, x, y, z, intensity, mask_label != 0 AS marked FROM ct_voxels
    QUALIFY @ = floor(avg(@) FILTER (mask_label != 0) OVER (PARTITION BY subject) + 0.5)""",
    "xyz",
    " UNION ALL ",
)
