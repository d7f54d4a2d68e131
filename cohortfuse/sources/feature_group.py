"""Feature group storage: append-only Parquet partitioned by event date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from cohortfuse.functions.sql import quoted
from cohortfuse.functions.times import utc_day_of_epoch
from cohortfuse.operators.records import (
    build_feature_definitions,
    record_id,
    get_value_columns,
)
from cohortfuse.runtime import checkpoint
from cohortfuse.schemas import ORIGIN_COLUMNS, GroupSchema
from cohortfuse.sources import files
from cohortfuse.sources.tables import LoadTable

_EVENT_DATE = utc_day_of_epoch("eventtime")

_SPARK_TYPES = {"Integral": "bigint", "Fractional": "double", "String": "string"}

_DEFAULTS = {
    "write_time": "current_timestamp()",
    "api_invocation_time": "current_timestamp()",
    "is_deleted": "false",
    "origin": "''",
    "origin_no": "0L",
}


def with_metadata_columns(records: DataFrame) -> DataFrame:
    """Select ID, value, event time, metadata and origin columns in storage order, defaulting the last two if absent."""
    existing_columns = set(records.columns)
    return records.selectExpr(
        *map(quoted, [record_id(records), *get_value_columns(records), "eventtime"]),
        *(
            name if name in existing_columns else f"{default} AS {name}"
            for name, default in _DEFAULTS.items()
        ),
    )


class FeatureGroup:
    """A feature group stored as a folder of ``definitions``, ``records`` and ingestion job ``reports``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._records = LoadTable(spark, f"{path}/records", partition_by=["event_date"])

    def has_records(self) -> bool:
        """Return whether any load has been appended, even an empty one."""
        return bool(self._records.loads())

    def definitions(self) -> list[dict] | None:
        """Return the group's feature definitions, or None if it has not been created."""
        path = f"{self.path}/definitions/features.json"
        return (
            files.read_json(self.spark, path)
            if files.exists(self.spark, path)
            else None
        )

    def schema(self) -> GroupSchema | None:
        """Return the schema that writes must conform to, or None if the group has not been created."""
        if (definitions := self.definitions()) is None:
            return None
        (id_column,) = (
            field["feature_name"]
            for field in definitions
            if field["role"] == "record_id"
        )
        features = (field for field in definitions if field["role"] == "feature")
        return GroupSchema(
            id_column,
            {
                field["feature_name"]: _SPARK_TYPES[field["feature_type"]]
                for field in features
            },
        )

    def report(self, name: str) -> LoadTable:
        return LoadTable(self.spark, f"{self.path}/reports/{name}")

    def add_to_report(self, name: str, df: DataFrame, run_time: float) -> None:
        """Append rows to a report with a trailing ``run_time`` column. Reruns are idempotent."""
        report = self.report(name)
        df = df.withColumn("run_time", lit(float(run_time)))
        if report.loads():
            existing = (
                self.spark.read.schema(df.schema)
                .parquet(report.path)
                .select(*map(quoted, df.columns))
            )
            df = df.exceptAll(existing.filter(col("run_time") == float(run_time)))
        report.append(df)

    def read(self) -> DataFrame:
        return self._records.read().drop("event_date")

    def append(self, records: DataFrame, load: int | None = None) -> None:
        """Append records with arbitrary event times, creating the group from their schema if it does not exist.

        Repeating an explicit load number is a no-op.
        """
        self._records.append(self._dated(records).hint("rebalance", "event_date"), load)

    def append_once(self, records: DataFrame, batch_label: str) -> None:
        """Append a micro-batch unless its label matches the last one appended. Batch jobs may write in between."""
        if self._records.last_label() != batch_label:
            self._records.append(
                self._dated(records).hint("rebalance", "event_date"), label=batch_label
            )

    def append_new(self, records: DataFrame) -> None:
        """Append only records that are not already stored, matching on ID, event time and origin."""
        self.append(self._not_stored(records))

    def append_run(self, records: DataFrame, run_time: float) -> None:
        """Like ``append_new``, but use ``run_time`` as the event time. A single date partition needs no shuffle."""
        timestamped = records.withColumn("eventtime", lit(float(run_time)))
        self._records.append(self._dated(self._not_stored(timestamped)))

    def _not_stored(self, records: DataFrame) -> DataFrame:
        """Anti-join against stored records, scanning only the partitions in the input's date range."""
        if not self.has_records():
            return records
        records = checkpoint(with_metadata_columns(records))
        min_date, max_date = records.selectExpr(
            f"min({_EVENT_DATE})", f"max({_EVENT_DATE})"
        ).first()
        join_keys = [record_id(records), "eventtime", *ORIGIN_COLUMNS]
        existing = self._records.read().filter(
            col("event_date").between(min_date, max_date)
        )
        return records.join(
            existing.select(join_keys).distinct(), join_keys, "left_anti"
        )

    def _dated(self, records: DataFrame) -> DataFrame:
        normalized = with_metadata_columns(records)
        self._create_or_check(build_feature_definitions(normalized.schema))
        return normalized.withColumn("event_date", expr(_EVENT_DATE))

    def _create_or_check(self, definitions: list[dict]) -> None:
        def write_definitions(folder: str) -> None:
            files.write_json(self.spark, f"{folder}/features.json", definitions)

        if files.publish_atomically(
            self.spark, f"{self.path}/definitions", write_definitions
        ):
            return
        actual, expected = (
            {
                (feature["feature_name"], feature["role"], feature["feature_type"])
                for feature in features
            }
            for features in (definitions, self.definitions())
        )
        if actual != expected:
            raise ValueError(
                f"The records differ from the definitions of {self.path}: {sorted(actual ^ expected)}"
            )


def list_feature_groups(spark: SparkSession, folder: str) -> dict[str, GroupSchema]:
    """Return the schemas of the existing feature groups in a folder, keyed by group name."""
    schemas = {
        name: FeatureGroup(spark, f"{folder}/{name}").schema()
        for name in files.list_names(spark, folder)
    }
    return {name: schema for name, schema in sorted(schemas.items()) if schema}


def read_group(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature group written by this library or stored as a plain Parquet table.

    Column names are lowercased because other writers preserve mixed case, as in "Case_ID" and "EventTime".
    """
    group = FeatureGroup(spark, path)
    df = group.read() if group.has_records() else spark.read.parquet(path)
    return df.toDF(*(name.lower() for name in df.columns))
