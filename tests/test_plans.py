"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest

from cohortfuse.plans import datasets, endpoints, genomic, imaging, radiomics, store
from tests.compare import get_formatted_plan


@pytest.fixture
def plan_of(spark, odd_tables):
    return lambda query: get_formatted_plan(query(spark, odd_tables))


def _extract_read_schemas(plan: str) -> str:
    return " ".join(re.findall(r"ReadSchema: (.*)", plan))


@pytest.mark.parametrize(
    "query",
    [
        genomic.expression_matrix_check,
        genomic.expression_transpose,
        store.put_record_decode,
        datasets.dataset_genomic_clinical,
        endpoints.confusion_matrix,
        imaging.volume_geometry,
        radiomics.radiomics_firstorder,
        radiomics.radiomics_shape_mesh,
    ],
)
def test_relational_queries_avoid_python_udfs_and_cartesian_products(plan_of, query):
    assert not re.search(
        "Python|InArrow|InPandas|CartesianProduct|NestedLoop", plan_of(query)
    )


@pytest.mark.parametrize(
    "query", [imaging.scan_file_manifest, imaging.segmentation_slice_match]
)
def test_header_queries_prune_pixels_column(plan_of, query):
    assert "pixels" not in _extract_read_schemas(plan_of(query))


def test_study_selection_scans_pixels_once_per_table_and_never_shuffles_them(plan_of):
    plan = plan_of(imaging.study_selection)
    assert _extract_read_schemas(plan).count("pixels") == 2
    assert not [
        exchange
        for exchange in re.findall(r"Exchange\nInput .*", plan)
        if "pixels" in exchange
    ]


def test_shape_features_push_down_mask_filter_and_prune_intensity(plan_of):
    plan = plan_of(radiomics.radiomics_shape_axes)
    assert "EqualTo(mask_label,1)" in plan
    assert "intensity" not in _extract_read_schemas(plan)


@pytest.mark.parametrize("query", [datasets.dataset_shapes, datasets.modality_coverage])
def test_dataset_reports_avoid_joins(plan_of, query):
    assert "Join" not in plan_of(query)


def test_latest_records_use_partial_aggregation_before_shuffle(plan_of):
    assert "partial_max_by" in plan_of(store.store_record_encode)


def test_cooccurrence_features_avoid_windows_and_sort_merge_joins(plan_of):
    assert not re.search(
        "Window|SortMergeJoin", plan_of(radiomics.radiomics_glcm_information)
    )


def test_cooccurrence_features_are_not_shuffled_by_direction(plan_of):
    assert not re.search(
        r"hashpartitioning\(.*direction", plan_of(radiomics.radiomics_glcm_information)
    )
