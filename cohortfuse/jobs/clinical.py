"""Encode clinical extracts and ingest them into the clinical feature group."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from cohortfuse.operators import clinical
from cohortfuse.operators.basics import require_columns
from cohortfuse.operators.records import conform_to_schema
from cohortfuse.runtime import checkpoint, run_concurrently
from cohortfuse.schemas import CLINICAL_HEADERS, CLINICAL_INDICATORS
from cohortfuse.sources.feature_group import FeatureGroup
from cohortfuse.sources.tables import save_table


def ingest_clinical(
    cases: DataFrame,
    group: FeatureGroup,
    run_time: float,
    require_prefix: bool = False,
    missing_outcome: str | None = "0",
) -> None:
    """Append one encoded record per eligible row, with ``run_time`` as its event time. Reruns are idempotent.

    A new group gets one indicator per category value in this extract; an existing one keeps its indicators and types.
    Dropped data is listed in the group's ``rows_without_id``, ``name_clashes`` and ``unseen_categories`` reports.
    """
    require_columns(cases, ["row_id", *CLINICAL_HEADERS], "The clinical extract")
    categories = checkpoint(
        clinical.category_counts(clinical.filter_study_cohort(cases))
    )
    schema = group.schema()
    indicators = (
        clinical.filter_indicator_names(schema.values)
        if schema
        else clinical.indicator_names(categories)
    )
    records = clinical.clinical_records(
        clinical.filter_eligible_cases(cases, require_prefix),
        indicators,
        missing_outcome,
    )
    reports = {
        "rows_without_id": clinical.filter_missing_ids(cases),
        "name_clashes": clinical.flag_name_collisions(categories)
        .filter("clash")
        .drop("clash"),
        "unseen_categories": clinical.unseen_categories(categories, indicators),
    }
    run_concurrently(
        cases.sparkSession,
        partial(
            group.append_run,
            conform_to_schema(records, schema) if schema else records,
            run_time,
        ),
        *(
            partial(group.add_to_report, name, report, run_time)
            for name, report in reports.items()
        ),
    )


def encode_extract(
    cases: DataFrame, output: str, indicators: Sequence[str] = CLINICAL_INDICATORS
) -> DataFrame:
    """One-hot encode eligible rows using the fixed indicator columns that a trained model expects.

    Writes the ``encoded`` and ``unseen_categories`` tables and returns ``encoded``.
    """
    eligible_cases = clinical.filter_eligible_cases(cases)
    unseen_categories = clinical.unseen_categories(
        clinical.category_counts(eligible_cases), indicators
    )
    encoded, _ = run_concurrently(
        cases.sparkSession,
        lambda: save_table(
            clinical.encode_categories(eligible_cases, indicators), f"{output}/encoded"
        ),
        lambda: save_table(unseen_categories, f"{output}/unseen_categories"),
    )
    return encoded
