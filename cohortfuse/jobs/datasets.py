"""Save and export datasets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, monotonically_increasing_id

from cohortfuse.operators.datasets import select_dataset
from cohortfuse.operators.records import Stores
from cohortfuse.sources.tables import CSV_DIALECT, save_table


def export_dataset(
    stores: Stores, data_type: str, output: str, current_only: bool = False
) -> DataFrame:
    """Save a dataset to ``output/table``, export it to ``output/csv`` without header or IDs, and return the table.

    The CSV output is sorted by clinical case ID, nulls last.
    """
    dataset = save_table(
        select_dataset(stores, data_type, current_only), f"{output}/table"
    )
    keys = [name for name in ("clinical_case_id", "case_id") if name in dataset.columns]
    # Use a unique row ID as the last sort key so that one case's rows can span multiple range partitions.
    df = dataset.withColumn("_place", monotonically_increasing_id())
    df.orderBy(*map(asc_nulls_last, keys), "_place").drop(*keys, "_place").write.csv(
        f"{output}/csv", **CSV_DIALECT
    )
    return dataset
