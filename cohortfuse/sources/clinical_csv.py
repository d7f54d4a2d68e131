"""CSV reader for the clinical extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cohortfuse.functions.sql import quoted
from cohortfuse.operators.basics import require_columns
from cohortfuse.operators.skew import with_row_number
from cohortfuse.schemas import CLINICAL_HEADERS
from cohortfuse.sources.tables import CSV_DIALECT


def read_clinical_csv(
    spark: SparkSession, path: str, line_breaks: bool = True
) -> DataFrame:
    """Read the clinical extract as strings and map its headers to the library's column names.

    Required headers must match exactly but may appear in any order; extra columns are ignored. All files must
    have the same header. If there is no ``row_id`` column, rows are numbered by file path and position in the file.
    ``line_breaks`` enables multiline values, which makes files non-splittable, so each is read by a single task.
    """
    reader = spark.read.options(
        **CSV_DIALECT,
        header=True,
        multiLine=line_breaks,
        enforceSchema=False,
        mode="FAILFAST",
    )
    header_df = reader.csv(path)
    require_columns(
        header_df, CLINICAL_HEADERS.values(), f"The clinical extract {path}"
    )
    schema = StructType(
        [
            StructField(name, LongType() if name == "row_id" else StringType())
            for name in header_df.columns
        ]
    )
    extract_df = reader.csv(path, schema)
    select_exprs = [
        f"{quoted(header)} AS {name}" for name, header in CLINICAL_HEADERS.items()
    ]
    if "row_id" in header_df.columns:
        return extract_df.selectExpr("row_id", *select_exprs)
    indexed_df = extract_df.selectExpr("_metadata.file_path AS file", *select_exprs)
    indexed_df = indexed_df.withColumn("place", monotonically_increasing_id())
    return with_row_number(indexed_df, [], ["file", "place"], "row_id").select(
        "row_id", *CLINICAL_HEADERS
    )
