"""Streaming monitors for feature group ingestion and model endpoint replies.

Each is a single streaming aggregation in update mode, whose changed rows are upserted into ``output/table``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, window
from pyspark.sql.streaming import StreamingQuery

from cohortfuse.functions.metrics import CONFUSION_CELLS, TOTAL
from cohortfuse.functions.sql import aliased_columns
from cohortfuse.functions.times import utc_day
from cohortfuse.operators.basics import union_all
from cohortfuse.operators.records import Stores, record_id
from cohortfuse.operators.replies import (
    parse_replies,
    compute_reply_confusion_counts,
    deduplicate_replies,
)
from cohortfuse.operators.skew import with_running_total
from cohortfuse.schemas import EXPECTED_IMAGING_RECORDS, MODALITIES
from cohortfuse.sources.tables import KeyedTable
from cohortfuse.streaming.runner import start_stateful


class CompletenessMonitor:
    """Counts the rows written to a feature group in 15-second tumbling windows."""

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        self.table = KeyedTable(spark, f"{output}/table", ["interval_start"])

    def start(
        self, writes_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        counts_df = writes_df.groupBy(window("write_time", "15 seconds")).count()
        counts_df = counts_df.selectExpr(
            "window.start AS interval_start", "count AS n_written"
        )
        return start_stateful(counts_df, self.table.upsert, self.output, interval)

    def read(self, expected_count: int = EXPECTED_IMAGING_RECORDS) -> DataFrame:
        """Return the counts with a running total, computed on read since a late row changes it for all later windows."""
        day_sql = utc_day("interval_start")
        totals_df = with_running_total(
            self.table.read(), [], ["interval_start"], day_sql, "n_written", "n_total"
        )
        return totals_df.selectExpr("*", f"n_total >= {expected_count} AS complete")


class CaseReadinessMonitor:
    """Emits a case once it has a record in all three feature groups."""

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        self.table = KeyedTable(spark, f"{output}/table", ["case_id"])

    def start(
        self, group_streams: Stores, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query. Uses a union rather than a join so state holds three timestamps per case, not every row."""
        arrivals_df = union_all(
            df.filter("NOT is_deleted").selectExpr(
                f"{record_id(df)} AS case_id", f"'{group}' source", "write_time"
            )
            for group, df in group_streams.items()
        )
        first_arrival_exprs = {
            f"{group}_at": f"min(IF(source = '{group}', write_time, NULL))"
            for group in MODALITIES
        }
        last_group_clauses = " ".join(
            f"WHEN {group}_at THEN '{group}'" for group in MODALITIES
        )
        ready_df = (
            arrivals_df.groupBy("case_id")
            .agg(*aliased_columns(first_arrival_exprs))
            .dropna()
            .selectExpr("*", f"greatest({', '.join(first_arrival_exprs)}) AS ready_at")
            .selectExpr("*", f"CASE ready_at {last_group_clauses} END AS waited_for")
        )
        return start_stateful(ready_df, self.table.upsert, self.output, interval)

    def read(self) -> DataFrame:
        return self.table.read()


class EndpointMetricsMonitor:
    """Tracks total and invalid reply counts, confusion counts and accuracy per model and UTC day."""

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        self.table = KeyedTable(spark, f"{output}/table", ["model_name", "reply_date"])

    def start(
        self, replies_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        agg_exprs = {"n_replies": "count(*)", "n_unsound": "count_if(NOT sound)"} | {
            name: f"sum({name})" for name in CONFUSION_CELLS
        }
        daily_metrics_df = (
            deduplicate_replies(
                compute_reply_confusion_counts(parse_replies(replies_df))
            )
            .groupBy("model_name", expr(f"{utc_day('replied_at')} AS reply_date"))
            .agg(*aliased_columns(agg_exprs))
            .selectExpr("*", f"try_divide(tp + tn, {TOTAL}) AS accuracy")
        )
        return start_stateful(
            daily_metrics_df, self.table.upsert, self.output, interval
        )

    def read(self) -> DataFrame:
        return self.table.read()
