"""Tests for DICOM decoding and for NIfTI and PNG export."""

import gzip
import struct
import zlib
from collections import defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pytest

from cohortfuse.jobs.imaging import decode_dicom
from cohortfuse.operators.basics import create_local_dataframe
from cohortfuse.plans import imaging, imaging_sql
from cohortfuse.sources import overlays
from cohortfuse.sources.dicom import read_dicom
from cohortfuse.sources.nifti import FOLDERS, read_oversized_subjects, write_nifti
from cohortfuse.sources.overlays import write_overlays
from cohortfuse.sources.tables import read_scans, read_volumes
from cohortfuse.sources.task_files import file_stem
from tests.compare import assert_same_rows, run_sql
from tests.dicom_files import (
    COMPRESSED,
    EXPLICIT,
    IMPLICIT,
    make_ct_slice,
    encode_dicom_file,
    make_segmentation,
)

VOXEL_SCHEMA = "subject string, x long, y long, z long, intensity int, mask_label int"
VOLUME_SCHEMA = "subject string, sx double, sy double, sz double"


@pytest.mark.parametrize("syntax", [EXPLICIT, IMPLICIT])
def test_decodes_dicom_files_and_quarantines_unreadable_ones(
    spark, odd_tables, tmp_path, syntax
):
    pixels = np.arange(-3, 3).reshape(2, 3)
    masks = np.arange(18).reshape(3, 2, 3) % 4 == 0
    valid_bytes = encode_dicom_file(make_ct_slice(2, pixels), syntax)
    # All but the first two are corrupted or misnamed on purpose.
    contents = {
        "deep/er/ct.dcm": valid_bytes,
        "seg.dcm": encode_dicom_file(make_segmentation(masks), syntax),
        "short pixels.dcm": valid_bytes[:-2],
        "compressed.dcm": encode_dicom_file(
            make_ct_slice(2, pixels) | {0x7FE00010: [{}]}, COMPRESSED
        ),
        "short header.dcm": valid_bytes[:150],
        "junk.dcm": bytes(range(256)),
        "upper.DCM": valid_bytes,
        "deep/empty.dcm": b"",
        "big-endian.dcm": encode_dicom_file(
            make_ct_slice(2, pixels), "1.2.840.10008.1.2.2"
        ),
        "two frames.dcm": encode_dicom_file(
            make_ct_slice(2, pixels) | {0x00280008: "2", 0x00280010: 1}, syntax
        ),
    }
    for name, content in contents.items():
        path = tmp_path / "in put" / "R01-1" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    files, frames = decode_dicom(spark, f"{tmp_path}/in put/", f"{tmp_path}/out")

    assert [df.dtypes for df in (files, frames)] == [
        df.dtypes for df in read_scans(spark, odd_tables)
    ]
    decoded = {
        row.file_path.removeprefix("R01-1/"): row
        for row in files.filter("subject = 'R01-1'").collect()
    }
    assert [decoded[name].size_bytes for name in contents] == list(
        map(len, contents.values())
    )
    assert files.count() == len(contents)
    header = ("2.999", "CT", "2.999.2", -1.5, 2.0, 5.0, 0.5, 0.75, 2, 3)
    assert decoded["deep/er/ct.dcm"][4:] == (*header, pixels.tolist(), None)
    assert (
        decoded["short pixels.dcm"][4:]
        == decoded["compressed.dcm"][4:]
        == (*header, None, None)
    )
    assert {
        decoded[name].study_uid
        for name in ("short header.dcm", "junk.dcm", "upper.DCM")
    } == {None}
    assert decoded["seg.dcm"].ref_uids == ["2.999.0", "2.999.1", "2.999.2"]
    expected = [
        ("R01-1/seg.dcm", i, f"2.999.{i}", 2.5 * i, 2, 3, mask.tolist())
        for i, mask in enumerate(masks)
    ]
    assert sorted(frames.collect()) == expected
    assert sorted(
        spark.read.parquet(f"{tmp_path}/out/_reports/quarantine").collect()
    ) == [
        ("R01-1/big-endian.dcm", "rejected", "big_endian"),
        ("R01-1/compressed.dcm", "header_only", "compressed_pixels"),
        ("R01-1/deep/empty.dcm", "rejected", "empty"),
        ("R01-1/junk.dcm", "rejected", "not_dicom"),
        ("R01-1/short header.dcm", "rejected", "malformed_header"),
        ("R01-1/short pixels.dcm", "header_only", "malformed_pixels"),
        ("R01-1/two frames.dcm", "header_only", "multi_frame"),
    ]


def test_read_dicom_lists_files_on_executors_and_skips_hidden_files(spark, tmp_path):
    visible = [f"R01-{i % 3}/study={i % 2}/{i}.dcm" for i in range(12)] + ["loose.dcm"]
    hidden = [
        "_drafts/1.dcm",
        ".trash/1.dcm",
        "R01-0/_old/1.dcm",
        "R01-0/._1.dcm",
        "R01-0/1.dcm._COPYING_",
    ]
    for name in visible + hidden:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(
            encode_dicom_file(make_ct_slice(1, np.array([[1, 2]])))
        )
    decoded = read_dicom(spark, str(tmp_path))
    assert sorted(decoded.select("file_path", "pixels").collect()) == [
        (name, [[1, 2]]) for name in sorted(visible)
    ]
    assert decoded.inputFiles() == []


def test_read_dicom_returns_no_rows_for_empty_dir_and_raises_for_missing_dir(
    spark, tmp_path
):
    assert read_dicom(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileNotFoundError):
        read_dicom(spark, f"{tmp_path}/absent")


@pytest.mark.parametrize("chunk_voxels", [7, 1000])
def test_nifti_files_match_source_volumes(spark, odd_tables, tmp_path, chunk_voxels):
    voxels, volumes = read_volumes(spark, odd_tables)
    spacings = {row.subject: row[1:4] for row in volumes.collect()}
    voxel_rows = defaultdict(list)
    for row in voxels.collect():
        voxel_rows[row.subject].append(row[1:])
    manifest = write_nifti(
        voxels, volumes, f"{tmp_path}/out put", chunk_voxels
    ).collect()
    assert sorted(row[:2] for row in manifest) == sorted(
        product(voxel_rows.keys() & spacings.keys(), ("image", "mask"))
    )

    for row in manifest:
        values = np.array(voxel_rows[row.subject])
        coords = values[:, :3] - values[:, :3].min(axis=0)
        grid = np.zeros(coords.max(axis=0) + 1, "<i4" if row.kind == "image" else "u1")
        grid[tuple(coords.T)] = (
            values[:, 3] if row.kind == "image" else values[:, 4] % 256
        )
        data = grid.tobytes(order="F")
        content = gzip.decompress(Path(row.file_path).read_bytes())
        assert Path(row.file_path).parent == tmp_path / "out put" / FOLDERS[row.kind]
        assert content[344:] == b"n+1" + bytes(5) + data
        assert struct.unpack_from("<4h", content, 40) == (3, *grid.shape)
        affine = np.diag([*spacings[row.subject], 1])
        assert struct.unpack_from("<12f", content, 280) == pytest.approx(
            affine[:3].ravel()
        )
        assert row[2:8] == (
            *grid.shape,
            len(data),
            grid.sum(dtype=np.int64),
            zlib.crc32(data),
        )


def test_rerun_overwrites_nifti_files_and_reports_oversized_volumes(spark, tmp_path):
    volumes = create_local_dataframe(
        spark, [("a", 1.0, 1.0, 1.0), ("wide", 1.0, 1.0, 1.0)], VOLUME_SCHEMA
    )
    for intensity in (1, 2):
        rows = [
            ("a", 0, 0, 0, intensity, 1),
            ("wide", 0, 0, 0, 0, 0),
            ("wide", 32_767, 0, 0, 0, 0),
        ]
        write_nifti(
            create_local_dataframe(spark, rows, VOXEL_SCHEMA), volumes, str(tmp_path)
        )
    (path,) = (tmp_path / "CT-Nifti").iterdir()
    assert gzip.decompress(path.read_bytes())[352:] == struct.pack("<i", 2)
    assert read_oversized_subjects(spark, str(tmp_path)).collect() == [
        ("wide", 32_768, 1, 1)
    ]


def test_file_names_are_safe_and_distinct():
    stems = [
        file_stem(subject)
        for subject in ("R01-001", "../up", "..%2Fup", "é" * 300, "é" * 301)
    ]
    assert stems[0] == "R01-001"
    assert len(set(stems)) == 5
    assert all("/" not in stem and len(stem) < 240 for stem in stems)


def _read_png_rgb(path: str) -> np.ndarray:
    content = Path(path).read_bytes()
    chunks = defaultdict(bytes)
    offset = 8
    while offset < len(content):
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        data = content[offset + 8 : offset + 8 + length]
        chunks[chunk_type] += data
        assert struct.unpack_from(">I", content, offset + 8 + length) == (
            zlib.crc32(chunk_type + data),
        )
        offset += 12 + length
    width, height = struct.unpack_from(">2I", chunks[b"IHDR"])
    palette_indices = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, 1 + width
    )[:, 1:]
    return np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[palette_indices]


def test_overlay_tints_mask_in_all_three_views(spark, tmp_path):
    cube = [
        ("cube", *coord, *((0, 2) if coord == (1, 1, 1) else (100, 0)))
        for coord in product(range(3), repeat=3)
    ]
    wide = [("wide", x, 0, 0, x, 1) for x in range(1000)]
    volumes = create_local_dataframe(
        spark, [("cube", 1.0, 1.0, 1.0), ("wide", 1.0, 0.0, 1.0)], VOLUME_SCHEMA
    )
    voxels = create_local_dataframe(spark, cube + wide, VOXEL_SCHEMA)
    cube_file, wide_file = sorted(
        write_overlays(voxels, volumes, str(tmp_path)).collect()
    )
    for view in np.split(_read_png_rgb(cube_file.file_path), 3, axis=1):
        assert view[128, 128].tolist() == [102, 102, 0]
        assert view[10, 128].tolist() == view[128, 10].tolist() == [255, 255, 255]
    assert _read_png_rgb(wide_file.file_path).shape == (1, 2001, 3)


def test_full_size_plane_renders_one_pixel_per_voxel_across_bands(spark, tmp_path):
    plane = spark.range(512 * 512).selectExpr(
        "id DIV 512 AS x", "id % 512 AS y", "0L AS z", "0 AS intensity"
    )
    # Rows 100 to 199 have no voxels, so some bands are blank.
    voxels = plane.filter("x DIV 100 != 1").selectExpr(
        "'chequered' AS subject", "*", "int((x + y) % 2) AS mask_label"
    )
    (overlay,) = write_overlays(
        voxels,
        create_local_dataframe(spark, [], VOLUME_SCHEMA),
        str(tmp_path),
        band_pixels=50_000,
    ).collect()
    x, y = np.indices((512, 512))
    assert np.array_equal(
        _read_png_rgb(overlay.file_path)[:, 1024:, 0] > 0,
        ((x + y) % 2 == 1) & (x // 100 != 1),
    )


def test_band_partition_size_stays_bounded_with_many_overlays(spark, monkeypatch):
    monkeypatch.setattr(overlays, "CELLS_PER_TASK", 80)
    coords = ("'z' AS axis", "id DIV 4 % 4 AS x", "id % 4 AS y", "0L AS z")
    planes = spark.range(200 * 16).selectExpr(
        "string(id DIV 16) AS subject", *coords, "0 AS intensity", "true marked"
    )
    bands = overlays._group_cells_by_band(
        planes,
        overlays._compute_layouts(
            planes,
            create_local_dataframe(spark, [], VOLUME_SCHEMA),
            overlays.BAND_PIXELS,
        ),
    )
    rows = bands.selectExpr(
        "spark_partition_id() AS task", "size(cells) AS size"
    ).collect()
    assert [row.size for row in rows] == [4 * 16] * 200
    assert np.bincount([row.task for row in rows]).max() <= 15


def test_exports_one_overlay_per_masked_volume_and_two_nifti_files_per_volume(
    spark, odd_tables
):
    voxel_subjects, volume_subjects = (
        {row.subject for row in df.collect()} for df in read_volumes(spark, odd_tables)
    )
    png_files = imaging.mask_overlay_pictures(spark, odd_tables).collect()
    assert sorted(row.subject for row in png_files) == sorted(
        voxel_subjects - {"blank"}
    )
    assert {row.file_path for row in png_files} == set(
        map(str, Path(png_files[0].file_path).parent.iterdir())
    )
    for row in png_files:
        assert (
            Path(row.file_path).stat().st_size == row.file_bytes
            and _read_png_rgb(row.file_path).size
        )
    assert imaging.volume_file_export(spark, odd_tables).count() == 2 * len(
        voxel_subjects & volume_subjects
    )


def test_imaging_job_writes_expected_files_and_records_their_paths(
    spark, odd_tables, tmp_path
):
    def query_for_roster(sql: str):
        return spark.createDataFrame(
            run_sql(
                f"FROM ({sql}) SEMI JOIN imaging_roster USING (subject)", odd_tables
            )
        )

    manifest = imaging.imaging_files_job(spark, odd_tables)
    voxels = query_for_roster(imaging_sql.IMAGING_CONVERT_JOB)
    volumes = query_for_roster(imaging_sql.VOLUME_GEOMETRY)
    assert_same_rows(
        manifest.select(manifest.columns[:8]), volumes.select(manifest.columns[:8])
    )
    nifti_files = {
        row[:2]: row for row in write_nifti(voxels, volumes, str(tmp_path)).collect()
    }
    png_paths = {
        row.subject: row.file_path
        for row in write_overlays(voxels, volumes, str(tmp_path)).collect()
    }
    roi_sizes = dict(
        voxels.filter("mask_label = 1").groupBy("subject").count().collect()
    )
    for row in manifest.collect():
        for kind, path, crc in (
            ("image", row.imagename, row.image_crc32),
            ("mask", row.maskname, row.mask_crc32),
        ):
            expected = nifti_files[row.subject, kind]
            assert (
                path.endswith(f"/{FOLDERS[kind]}/{file_stem(row.subject)}.nii.gz")
                and crc == expected.data_crc32
            )
            assert gzip.decompress(Path(path).read_bytes()) == gzip.decompress(
                Path(expected.file_path).read_bytes()
            )
        assert row.picture_path.endswith(f"/PNG/{file_stem(row.subject)}.png")
        assert np.array_equal(
            _read_png_rgb(row.picture_path), _read_png_rgb(png_paths[row.subject])
        )
        assert (row.recorded, row.diagnostics_voxel_count) == (
            row.subject in roi_sizes,
            roi_sizes.get(row.subject),
        )
        assert (row.n_features is not None) == row.recorded
