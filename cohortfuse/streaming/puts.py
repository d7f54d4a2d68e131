"""Streaming jobs that append put requests to feature groups, maintain the latest records, or score them."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortfuse.operators.model.design import (
    assemble_features,
    clinical_context,
    raw_vector,
)
from cohortfuse.operators.puts import (
    accepted,
    get_latest_puts,
    rejected,
    to_typed_records,
    validate,
    deduplicate_puts,
)
from cohortfuse.operators.records import Stores, infer_group_schema
from cohortfuse.operators.skew import prefilter_by_keys
from cohortfuse.runtime import checkpoint, run_concurrently
from cohortfuse.schemas import GROUP_SCHEMAS, GroupSchema
from cohortfuse.sources.feature_group import (
    FeatureGroup,
    list_feature_groups,
    with_metadata_columns,
)
from cohortfuse.sources.model_files import load_model
from cohortfuse.sources.tables import KeyedTable, LoadTable
from cohortfuse.streaming.runner import start_stateful


class PutIngest:
    """Appends each accepted put to ``output/<group>`` exactly once and quarantines the rest in ``rejected_puts``.

    Puts are validated and cast using the schemas of the groups already in ``output``, whichever job created them.
    ``new_groups`` are created if they do not exist; puts for any other group are rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        new_groups: Mapping[str, GroupSchema] = GROUP_SCHEMAS,
    ):
        self.output = output
        self.schemas = {**new_groups, **list_feature_groups(spark, output)}
        self.groups = {
            group: FeatureGroup(spark, f"{output}/{group}") for group in self.schemas
        }
        self.quarantine = LoadTable(spark, f"{output}/rejected_puts")

    def start(self, puts_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_stateful(
            validate(deduplicate_puts(puts_df), self.schemas),
            self._write,
            self.output,
            interval,
        )

    def _write(self, validated_df: DataFrame, batch_id: int) -> None:
        def append_accepted(group: str) -> None:
            self.groups[group].append_once(
                to_typed_records(accepted(validated_df), group, self.schemas),
                f"puts-{batch_id}",
            )

        append_rejected = partial(
            self.quarantine.append, rejected(validated_df), batch_id
        )
        run_concurrently(
            validated_df.sparkSession,
            append_rejected,
            *(partial(append_accepted, group) for group in self.groups),
        )

    def read(self) -> dict[str, DataFrame]:
        return {name: group.read() for name, group in self.groups.items()}


class LatestRecords:
    """Maintains the latest record for each id in ``output/<group>``.

    The streaming state holds each record's latest put, so a micro-batch writes its changes without reading the tables.
    To match existing feature groups, pass the result of ``list_feature_groups`` as ``schemas``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        schemas: Mapping[str, GroupSchema] = GROUP_SCHEMAS,
    ):
        self.output = output
        self.schemas = schemas
        self.tables = {
            group: KeyedTable(spark, f"{output}/{group}", [schemas[group].record_id])
            for group in schemas
        }

    def start(self, puts_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        latest_puts_df = get_latest_puts(accepted(validate(puts_df, self.schemas)))
        return start_stateful(latest_puts_df, self._write, self.output, interval)

    def _write(self, updates_df: DataFrame, batch_id: int) -> None:
        def upsert_group(group: str) -> None:
            records_df = with_metadata_columns(
                to_typed_records(updates_df, group, self.schemas)
            )
            self.tables[group].upsert(records_df.hint("rebalance"), batch_id)

        run_concurrently(
            updates_df.sparkSession,
            *(partial(upsert_group, group) for group in self.tables),
        )

    def read(self) -> dict[str, DataFrame]:
        return {group: table.read() for group, table in self.tables.items()}


class Scoring:
    """Scores each new genomic put and appends the result to ``output/predictions``.

    The model and the clinical and imaging records used to enrich each case are snapshotted when the stream starts.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        self.predictions = LoadTable(spark, f"{output}/predictions")

    def start(
        self,
        puts_df: DataFrame,
        stores: Stores,
        model_folder: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        model = load_model(puts_df.sparkSession, model_folder)
        features = model.projection.features
        context_df = checkpoint(clinical_context(stores, features).drop("label"))

        def write_predictions(batch_df: DataFrame, batch_id: int) -> None:
            scored_df = model.score(
                assemble_features(
                    batch_df,
                    prefilter_by_keys(context_df, batch_df.select("case_id")),
                    features,
                )
            )
            self.predictions.append(
                scored_df.selectExpr("put_id", "* EXCEPT (put_id)"), batch_id
            )

        schemas = {"genomic": infer_group_schema(stores["genomic"])}
        validated_df = validate(
            deduplicate_puts(puts_df.filter("feature_group = 'genomic'")), schemas
        )
        records_df = to_typed_records(accepted(validated_df), "genomic", schemas)
        genomic_df = records_df.selectExpr(
            "origin_no AS put_id",
            "case_id",
            raw_vector(records_df, features, "genomic"),
        )
        return start_stateful(genomic_df, write_predictions, self.output, interval)

    def read(self) -> DataFrame:
        return self.predictions.read()
