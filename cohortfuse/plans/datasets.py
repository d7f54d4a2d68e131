"""Queries that join the raw feature store tables. Wide column groups are returned as arrays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortfuse.functions.sql import array_of
from cohortfuse.jobs.datasets import export_dataset
from cohortfuse.operators import datasets
from cohortfuse.runtime import new_folder
from cohortfuse.schemas import CLINICAL_INDICATORS, RADIOMIC_FEATURES
from cohortfuse.sources.tables import read_stores


def _pack_into_array(df: DataFrame, columns: Sequence[str], alias: str) -> DataFrame:
    output_columns = [column for column in df.columns if column not in columns[1:]]
    return df.selectExpr(
        *(
            f"{array_of(columns)} AS {alias}" if column == columns[0] else column
            for column in output_columns
        )
    )


def _load_dataset(spark: SparkSession, tables: str, data_type: str) -> DataFrame:
    return datasets.select_dataset(
        read_stores(spark, tables, datasets.modalities_of(data_type)), data_type
    )


def dataset_genomic(spark: SparkSession, tables: str) -> DataFrame:
    """Return the gene expression values of every stored genomic row."""
    return _load_dataset(spark, tables, "genomic")


def dataset_genomic_clinical(spark: SparkSession, tables: str) -> DataFrame:
    """Left join the stored clinical rows to the genomic rows on case ID."""
    return _pack_into_array(
        _load_dataset(spark, tables, "genomic-clinical"),
        CLINICAL_INDICATORS,
        "indicators",
    )


def dataset_three_modalities(spark: SparkSession, tables: str) -> DataFrame:
    """Left join the stored genomic, clinical and imaging rows on case ID, save the result and export it as CSV."""
    dataset = export_dataset(
        read_stores(spark, tables),
        datasets.ALL_MODALITIES,
        new_folder(spark, "dataset"),
    )
    return _pack_into_array(
        _pack_into_array(dataset, CLINICAL_INDICATORS, "indicators"),
        RADIOMIC_FEATURES,
        "imaging_features",
    )


def dataset_shapes(spark: SparkSession, tables: str) -> DataFrame:
    """Report the row, column and null counts of the three datasets."""
    return datasets.dataset_shapes(read_stores(spark, tables))


def class_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count the joined rows per outcome class to reveal class imbalance and unexpected labels."""
    return datasets.class_counts(read_stores(spark, tables))


def modality_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Count cases by available modalities and report the three-way join fan-out caused by repeated writes."""
    return datasets.modality_coverage(read_stores(spark, tables))
