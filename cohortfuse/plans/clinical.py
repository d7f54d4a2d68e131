"""Queries on the clinical extract."""

import time

from pyspark.sql import DataFrame, SparkSession

from cohortfuse.functions.names import header_name
from cohortfuse.functions.sql import array_of, literals, quoted
from cohortfuse.jobs.clinical import encode_extract, ingest_clinical
from cohortfuse.operators import clinical
from cohortfuse.runtime import new_folder
from cohortfuse.schemas import CLINICAL_INDICATORS, LABEL_COLUMN, NUMERIC_HEADERS
from cohortfuse.sources.feature_group import FeatureGroup
from cohortfuse.sources.tables import read_table, save_table

# Clinical record columns other than the id, one-hot indicators and event time.
NON_INDICATOR_COLUMNS = [*map(header_name, NUMERIC_HEADERS.values()), LABEL_COLUMN]


def indicator_list_expr(records: DataFrame, condition: str) -> str:
    """Return SQL for the sorted, comma-separated names of the indicators whose ``value`` satisfies ``condition``."""
    indicators = clinical.filter_indicator_names(records.columns)
    return f"""array_join(sort_array(zip_with(array({literals(indicators)})::array<string>,
        {array_of(map(quoted, indicators))}, (name, value) -> IF({condition}, name, NULL))), ',')"""


def clinical_ingest_job(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the extract into a new clinical feature group, and list each record with the indicators it sets."""
    group = FeatureGroup(spark, new_folder(spark, "clinical-group"))
    ingest_clinical(read_table(spark, tables, "clinical_cases"), group, time.time())
    records = group.read()
    active_indicators = f"{indicator_list_expr(records, 'value = 1')} AS indicators"
    return records.selectExpr(
        "origin_no AS row_id",
        "case_id",
        active_indicators,
        *NON_INDICATOR_COLUMNS,
        "eventtime",
    )


def clinical_type_inference(spark: SparkSession, tables: str) -> DataFrame:
    """Return the feature name and type of each extract column, inferring the type from all its values."""
    return clinical.infer_types(read_table(spark, tables, "clinical_cases"))


def clinical_cohort_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Report whether each row passes the cohort filters, any exclusion reason, and whether its outcome is known."""
    return clinical.audit_cohort(read_table(spark, tables, "clinical_cases"))


def clinical_onehot_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """Fit and save the one-hot vocabulary, flagging collisions caused by name normalisation."""
    vocabulary = clinical.fit_vocabulary(read_table(spark, tables, "clinical_cases"))
    return save_table(vocabulary, new_folder(spark, "vocabulary"))


def clinical_encode_stored_schema(spark: SparkSession, tables: str) -> DataFrame:
    """One-hot encode the extract into an array of the stored clinical feature group's 80 indicators."""
    encoded = encode_extract(
        read_table(spark, tables, "clinical_cases"),
        new_folder(spark, "encoded-extract"),
    )
    return encoded.selectExpr(
        "row_id",
        "case_id",
        f"{array_of(CLINICAL_INDICATORS)} AS indicators",
        "n_unseen",
    )
