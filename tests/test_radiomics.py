"""Check radiomic features against brute-force references across tile and block sizes."""

import math
import re
import tracemalloc
from collections import Counter
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from cohortfuse.operators.basics import repartition_packed, create_local_dataframe
from cohortfuse.operators.radiomics import counters, diameters, sizes, tones
from cohortfuse.operators.radiomics.axes import compute_axis_features
from cohortfuse.operators.radiomics.cooccurrence import (
    compute_cooccurrence_features,
    build_triangular_matrices,
)
from cohortfuse.operators.radiomics.diameters import diameter_features
from cohortfuse.operators.radiomics.lesions import find_lesions
from cohortfuse.operators.radiomics.mesh import cell_shapes, mesh_features
from cohortfuse.operators.radiomics.region import (
    summarise_regions,
    filter_tumour_region,
)
from cohortfuse.operators.radiomics.tiles import TileCounts, partition_into_tiles
from cohortfuse.plans import imaging_sql, radiomics
from cohortfuse.schemas import RADIOMIC_FAMILIES, RADIOMIC_FEATURES
from cohortfuse.sources.tables import read_volumes
from tests import brute_force
from tests.compare import assert_same_rows, get_formatted_plan, to_rows, run_sql
from tests.metrics import measured

TOLERANCE = 1e-7


@pytest.fixture(params=["tiny_tables", "odd_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def odd_region(spark, odd_tables):
    return filter_tumour_region(read_volumes(spark, odd_tables)[0])


@pytest.fixture(scope="module")
def small_tumours(spark):
    """Return the regions and voxel spacings of 200 synthetic 8x8x8 cubes with noisy intensities."""
    subject_expr = "concat('cube ', id DIV 512) AS subject"
    coord_exprs = ("id DIV 64 % 8 + 1 AS x", "id DIV 8 % 8 + 1 AS y", "id % 8 + 1 AS z")
    region_df = spark.range(200 * 512).selectExpr(
        subject_expr, *coord_exprs, "pmod(hash(id), 300) AS intensity"
    )
    return region_df, spark.range(0, 200 * 512, 512).selectExpr(
        subject_expr, "1D AS sx", "1D AS sy", "1D AS sz"
    )


@cache
def _load_regions(tables: str, voxels: str = "FROM ct_voxels") -> dict:
    return brute_force.extract_regions(to_rows(run_sql(voxels, tables)))


@cache
def _compute_expected_features(
    tables: str, voxels: str = "FROM ct_voxels", volumes: str = "FROM ct_volumes"
) -> dict[str, dict]:
    spacing = {
        row["subject"]: (row["sx"], row["sy"], row["sz"])
        for row in to_rows(run_sql(volumes, tables))
    }
    regions = _load_regions(tables, voxels)
    return {
        subject: brute_force.compute_all_features(region, spacing.get(subject))
        for subject, region in regions.items()
    }


def _assert_features(result_df, tables: str) -> None:
    feature_names = result_df.columns[1:]
    expected = [
        {"subject": subject} | {name: features[name] for name in feature_names}
        for subject, features in _compute_expected_features(tables).items()
        if feature_names[0] in features
    ]
    assert_same_rows(result_df, expected, TOLERANCE)


def _assert_records(records: list[dict], features: dict[str, dict]) -> None:
    for record in records:
        for family, feature_names in RADIOMIC_FAMILIES.items():
            if family != "shape":
                record |= dict(
                    zip(feature_names, record[f"original_{family}"], strict=True)
                )
    assert_same_rows(
        [
            {name: record[name] for name in ("subject", *RADIOMIC_FEATURES)}
            for record in records
        ],
        [
            {"subject": subject} | dict.fromkeys(RADIOMIC_FEATURES) | values
            for subject, values in features.items()
        ],
        TOLERANCE,
    )


def _count_rows_per_partition(df) -> list[int]:
    return list(
        Counter(
            row.task
            for row in df.selectExpr("*", "spark_partition_id() AS task").collect()
        ).values()
    )


def _compute_expected_lesions(tables: str) -> list[dict]:
    return [
        {"subject": subject, "lesion_no": lesion_no, "n_voxels": len(voxels)}
        | dict(zip(("first_x", "first_y", "first_z"), min(voxels)))
        | {"mean_intensity": np.mean([region[voxel] for voxel in voxels])}
        for subject, region in _load_regions(tables).items()
        for lesion_no, voxels in enumerate(
            sorted(
                brute_force.find_connected_components(dict.fromkeys(region)),
                key=lambda lesion: (-len(lesion), min(lesion)),
            ),
            start=1,
        )
    ]


@pytest.mark.parametrize(
    "family",
    "firstorder shape_axes shape_diameters shape_mesh glcm_moments glcm_information glrlm glszm gldm ngtdm".split(),
)
def test_features_match_brute_force(spark, tables, family):
    _assert_features(getattr(radiomics, f"radiomics_{family}")(spark, tables), tables)


def test_records_from_stacked_volumes_contain_all_features(spark, tables):
    records = to_rows(radiomics.radiomics_feature_rows(spark, tables))
    _assert_records(records, _compute_expected_features(tables))
    image_names = {
        row["subject"]: row["image_name"]
        for row in to_rows(run_sql("FROM ct_volumes", tables))
    }
    for record in records:
        assert record["diagnostics_voxel_count"] == len(
            _load_regions(tables)[record["subject"]]
        )
        assert record["imagename"] == image_names.get(record["subject"])


def test_records_from_slice_files_match_converted_volume_features(spark, tables):
    statuses = to_rows(run_sql(imaging_sql.IMAGING_RUN_STATUS, tables))
    features = _compute_expected_features(
        tables, imaging_sql.IMAGING_CONVERT_JOB, imaging_sql.VOLUME_GEOMETRY
    )
    completed = {
        row["subject"]: features[row["subject"]]
        for row in statuses
        if row["status"] == "completed"
    }
    _assert_records(to_rows(radiomics.imaging_ingest_job(spark, tables)), completed)


def test_padded_records_use_masks_aligned_by_slice_position(spark, odd_tables):
    expected_sql = f"""SELECT subject, study_uid, sum(n_region)::BIGINT AS n, sum(region_sum) / sum(n_region) AS mean
        FROM ({imaging_sql.MASK_ALIGN_PADDED}) SEMI JOIN ({imaging_sql.STUDY_SELECTION}) USING (subject, study_uid)
        SEMI JOIN imaging_roster USING (subject) GROUP BY 1, 2 HAVING n > 0"""
    mean_expr = f"original_firstorder[{RADIOMIC_FAMILIES['firstorder'].index('original_firstorder_mean')}] AS mean"
    records_df = radiomics.imaging_ingest_padded(spark, odd_tables)
    actual_df = records_df.selectExpr(
        "subject", "study_uid", "diagnostics_voxel_count AS n", mean_expr
    )
    assert_same_rows(actual_df, run_sql(expected_sql, odd_tables))


def test_zones_match_brute_force(spark, tables):
    expected = [
        {"subject": subject, "level": level, "zone_size": size, "n_zones": count}
        for subject, region in _load_regions(tables).items()
        for (level, size), count in Counter(
            brute_force.zones(brute_force.discretise_intensities(region))
        ).items()
    ]
    assert_same_rows(radiomics.glszm_matrix(spark, tables), expected)


def test_lesions_match_brute_force(spark, tables):
    assert_same_rows(
        radiomics.mask_lesions(spark, tables), _compute_expected_lesions(tables)
    )


@pytest.mark.parametrize("side", [1, 3])
def test_texture_features_are_independent_of_tile_size(odd_region, odd_tables, side):
    counts = TileCounts.of(odd_region, counters.TEXTURE_COUNTERS, side).saved()
    summary = summarise_regions(odd_region)
    _assert_features(
        compute_cooccurrence_features(build_triangular_matrices(counts, summary)),
        odd_tables,
    )
    _assert_features(
        sizes.compute_size_features(
            sizes.build_run_length_matrices(counts, summary), "glrlm"
        ),
        odd_tables,
    )
    _assert_features(
        sizes.compute_size_features(
            sizes.build_size_zone_matrices(counts, summary), "glszm"
        ),
        odd_tables,
    )
    _assert_features(
        sizes.compute_size_features(
            sizes.build_dependence_matrices(counts, summary), "gldm"
        ),
        odd_tables,
    )
    _assert_features(
        tones.compute_tone_features(tones.build_tone_matrices(counts, summary)),
        odd_tables,
    )


def test_lesions_exceeding_local_edge_limit_are_merged(odd_region, odd_tables):
    assert_same_rows(
        find_lesions(odd_region, side=2, max_local_edges=10),
        _compute_expected_lesions(odd_tables),
    )


@pytest.mark.parametrize("block_bits", [0, 2])
def test_diameters_are_independent_of_block_size(
    spark, odd_region, odd_tables, block_bits
):
    _assert_features(
        diameter_features(odd_region, read_volumes(spark, odd_tables)[1], block_bits),
        odd_tables,
    )


def test_diameters_of_asymmetric_shapes_match_brute_force(spark):
    grid = list(product(range(-9, 10), repeat=3))
    shapes = {
        "half ball": [
            (x, y, z) for x, y, z in grid if x * x + y * y + z * z <= 81 and z >= 0
        ],
        "cone": [(x, y, z) for x, y, z in grid if 5 * (y * y + z * z) <= (x + 9) ** 2],
        "two pieces": [
            (x + 300 * (z > 0), y, z)
            for x, y, z in grid
            if abs(x) + abs(y) + abs(z) <= 7
        ],
    }
    rows = [(name, *voxel) for name, voxels in shapes.items() for voxel in voxels]
    spacing = (0.7, 0.9, 2.5)
    region_df = create_local_dataframe(
        spark, rows, "subject string, x long, y long, z long"
    )
    spacings = [(name, *spacing) for name in shapes]
    volumes_df = create_local_dataframe(
        spark, spacings, "subject string, sx double, sy double, sz double"
    )
    for row in diameter_features(region_df, volumes_df).collect():
        for name, value in brute_force.compute_diameters(
            dict.fromkeys(shapes[row.subject]), spacing
        ).items():
            assert row[f"original_shape_{name}"] == pytest.approx(value, rel=1e-12)


def test_hemisphere_distance_computations_scale_subquadratically(monkeypatch):
    original_reach, counts = diameters._reach, []
    monkeypatch.setattr(
        diameters,
        "_reach",
        lambda offsets, pad: counts.append(offsets.size)
        or original_reach(offsets, pad),
    )

    def measure_cost(radius: int) -> int:
        u, v = np.indices((2 * radius + 1,) * 2).reshape(2, -1) - radius
        u, v = (axis[u * u + v * v <= radius**2] for axis in (u, v))
        lines = np.column_stack(
            [u, v, 0 * u, np.sqrt(radius**2 - u * u - v * v).astype(int)]
        )
        counts.clear()
        actual = diameters._compute_diameters(
            pa.array([lines.ravel()]), pa.array([[1.0] * 3]), pa.array([[0.0] * 3])
        )
        assert actual.to_pylist() == [2 * radius]
        return sum(counts)

    assert (
        measure_cost(radius=160)
        < 6 * measure_cost(radius=80)
        < 36 * measure_cost(radius=40)
    )


def test_shape_features_handle_large_coordinates_and_distant_components(
    spark, odd_region, odd_tables
):
    volumes_df = read_volumes(spark, odd_tables)[1]
    offset = 2**50 - 3
    translated_df = odd_region.selectExpr(
        "subject", f"x + {offset} AS x", f"y - {offset} AS y", "z", "intensity"
    )
    _assert_features(
        compute_axis_features(summarise_regions(translated_df), volumes_df), odd_tables
    )

    scattered_df = odd_region.selectExpr(
        "'noise' AS subject", "x + crc32(subject) AS x", "y % 9 AS y", "z % 9 AS z"
    )
    region = dict.fromkeys(row[1:] for row in scattered_df.collect())
    (actual,) = diameter_features(scattered_df.distinct(), volumes_df).collect()
    for name, value in brute_force.compute_diameters(
        region, volumes_df.filter("subject = 'noise'").first()[1:4]
    ).items():
        assert actual[f"original_shape_{name}"] == pytest.approx(value, rel=1e-13)


def test_tile_size_is_bounded_by_side_length(odd_region):
    assert (
        partition_into_tiles(odd_region, side=2)
        .selectExpr("max(size(voxels))")
        .first()[0]
        <= 4**3
    )
    with pytest.raises(ValueError, match="side"):
        partition_into_tiles(odd_region, side=254)


def test_small_tumour_diameters_shuffle_voxels_once(spark, small_tumours):
    with measured(spark) as metrics:
        actual = diameter_features(*small_tumours).collect()
    assert [row.original_shape_maximum3ddiameter for row in actual] == pytest.approx(
        [math.hypot(8, 7, 7)] * 200
    )
    assert metrics.shuffled_bytes < 12 * 200 * 512


def test_small_tumour_diameters_shuffle_only_boundary_voxels_regardless_of_position(
    spark, small_tumours
):
    region_df, volumes_df = small_tumours
    centred_df = region_df.selectExpr(
        "subject", "x - 5 AS x", "y - 5 AS y", "z - 5 AS z"
    )
    with measured(spark) as metrics:
        actual = diameter_features(centred_df, volumes_df).collect()
    assert [row.original_shape_maximum3ddiameter for row in actual] == pytest.approx(
        [math.hypot(8, 7, 7)] * 200
    )
    assert metrics.shuffled_bytes < 6 * 200 * 512


def test_diameters_ignore_row_order_duplicates_and_rows_with_nulls(spark):
    rng = np.random.default_rng(0)
    spacing = (0.7, 0.9, 2.5)
    voxels = [tuple(voxel) for voxel in rng.integers(-5, 5, (600, 3)).tolist()]
    rows = [
        (subject, *voxel)
        for voxel in voxels * 2
        for subject in ("sponge", "flat", "unlisted", None)
    ]
    rows += [
        ("sponge", None, 90, 90),
        ("sponge", -90, None, 90),
        ("sponge", 90, 90, None),
        ("nowhere", None, 0, 0),
    ]
    region_df = create_local_dataframe(
        spark, rows, "subject string, x long, y long, z long"
    ).repartition(3)
    spacings = [
        ("sponge", *spacing),
        ("nowhere", *spacing),
        (None, *spacing),
        ("flat", 1.0, 1.0, 0.0),
    ]
    volumes_df = create_local_dataframe(
        spark, spacings, "subject string, sx double, sy double, sz double"
    )
    max_diameters = brute_force.compute_diameters(dict.fromkeys(voxels), spacing)
    expected = {"subject": "sponge"} | {
        f"original_shape_{name}": value for name, value in max_diameters.items()
    }
    assert_same_rows(diameter_features(region_df, volumes_df), [expected])
    assert diameter_features(
        region_df.filter("subject = 'absent'"), volumes_df
    ).isEmpty()


def test_mesh_features_shuffle_strips_instead_of_cell_columns(spark, small_tumours):
    with measured(spark) as metrics:
        actual = mesh_features(*small_tumours).collect()
    assert [row.original_shape_meshvolume for row in actual] == pytest.approx(
        [7**3 + 3 * 7**2 + 1.5 * 7 + 1 / 6] * 200
    )
    assert metrics.shuffled_bytes < 5 * 200 * 512


def test_matrix_cells_are_shuffled_once(small_tumours):
    region_df, _ = small_tumours
    plan = get_formatted_plan(
        build_triangular_matrices(
            TileCounts.of(region_df, [counters.count_pairs]),
            summarise_regions(region_df),
        )
    )
    assert len(re.findall(r"Exchange\nInput .*direction", plan)) == 1


def test_packed_matrix_cells_shuffle_fewer_bytes_than_rows(spark, small_tumours):
    region_df, _ = small_tumours
    counts = TileCounts.of(region_df, [counters.count_pairs]).saved()
    with measured(spark) as baseline_metrics:
        pair_counts = counts["pairs"].repartition(counts.tasks, "subject").toArrow()
    with measured(spark) as metrics:
        matrices = build_triangular_matrices(
            counts, summarise_regions(region_df)
        ).toArrow()
    assert np.sum(matrices["n"]) == np.sum(pair_counts["n"])
    assert metrics.shuffled_bytes < 0.75 * baseline_metrics.shuffled_bytes


def test_repartition_packed_preserves_nulls_and_duplicates(spark):
    rows = [
        ("a", 1, 0.5),
        ("a", 1, 0.5),
        ("a", None, 2.0),
        ("b", None, None),
        ("", 2**62, 1.0),
        (None, -3, 4.0),
    ] * 3
    df = create_local_dataframe(spark, rows, "subject string, bin long, total double")
    repartitioned_df = repartition_packed(df, 3, "subject")
    assert_same_rows(repartitioned_df, df)
    assert (
        repartitioned_df.selectExpr("subject", "spark_partition_id()")
        .distinct()
        .count()
        == 4
    )
    assert repartition_packed(df.filter("bin = 0"), 3, "subject").isEmpty()


def test_matrix_partition_size_stays_bounded_with_many_tumours(
    small_tumours, monkeypatch
):
    monkeypatch.setattr(
        "cohortfuse.operators.radiomics.region.VOXELS_PER_TASK", 5 * 512
    )
    region_df, _ = small_tumours
    matrices_df = build_triangular_matrices(
        TileCounts.of(region_df, [counters.count_pairs]), summarise_regions(region_df)
    )
    subjects_per_partition = _count_rows_per_partition(
        matrices_df.groupBy("subject").max("level")
    )
    assert sum(subjects_per_partition) == 200 and max(subjects_per_partition) <= 15


def test_tile_partition_size_stays_bounded_with_many_tumours(
    small_tumours, monkeypatch
):
    monkeypatch.setattr(
        "cohortfuse.operators.radiomics.region.VOXELS_PER_TASK", 5 * 512
    )
    tiles_per_partition = _count_rows_per_partition(
        partition_into_tiles(small_tumours[0])
    )
    assert sum(tiles_per_partition) == 200 and max(tiles_per_partition) <= 15


def test_count_zones_on_full_tile_uses_less_memory_than_its_edge_list():
    x, y, z = np.indices((32, 32, 32)).reshape(3, -1) + 1
    tiles = counters.Tiles(
        pa.record_batch({"subject": ["flat"], "voxels": [x << 16 | y << 8 | z]}), 32, 0
    )
    tracemalloc.start()
    try:
        outputs = {table: columns for table, _, columns in counters.count_zones(tiles)}
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert outputs["zones"]["size"].tolist() == [32**3]
    assert peak_bytes < 13 * 2 * 8 * 32**3


def test_sphere_mesh_approximates_analytic_volume_and_sphericity(spark):
    sphere_rows = [
        ("ball", *voxel)
        for voxel in product(range(-20, 21), repeat=3)
        if math.hypot(*voxel) <= 20
    ]
    region_df = create_local_dataframe(
        spark,
        [*sphere_rows, ("voxel", 0, 0, 0)],
        "subject string, x long, y long, z long",
    )
    spacings = [("ball", 1.0, 1.0, 1.0), ("voxel", 1.0, 2.0, 3.0)]
    volumes_df = create_local_dataframe(
        spark, spacings, "subject string, sx double, sy double, sz double"
    )
    features = {
        row.subject: row for row in mesh_features(region_df, volumes_df).collect()
    }
    assert features["ball"].original_shape_meshvolume == pytest.approx(
        4 / 3 * math.pi * 20**3, rel=0.01
    )
    assert 0.9 < features["ball"].original_shape_sphericity < 1
    assert features["voxel"].original_shape_meshvolume == pytest.approx(1.0)


def test_cell_volume_is_monotonic_in_occupied_corners():
    volume = {0: 0.0} | {
        pattern: enclosed_volume for pattern, enclosed_volume, _ in cell_shapes()
    }
    assert (volume[1], volume[0b1111], volume[255]) == pytest.approx((1 / 48, 1 / 2, 1))
    assert all(
        volume[pattern | 1 << corner] >= volume[pattern]
        for pattern in volume
        for corner in range(8)
    )
