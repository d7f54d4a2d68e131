"""Window functions and joins that stay parallel when keys are heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from cohortfuse.functions.sql import literals
from cohortfuse.runtime import checkpoint

BROADCAST_BYTES = 32 * 1024 * 1024
SALTS = 1024
MAX_SALTED_KEYS = 10_000
# Maximum number of keys to inline in an IN filter, which predicate pushdown can use to skip row groups.
MAX_LISTED_KEYS = 1000


def with_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket_expr: str,
    value_expr: str,
    name: str,
) -> DataFrame:
    """Add the cumulative sum of ``value_expr``, ordered by ``order``, within each group of non-null ``keys``.

    ``bucket_expr`` must be non-decreasing in that order. Each bucket is summed independently, and only
    the bucket totals go through a window over the whole group.
    """
    bucketed = rows.withColumn("_bucket", expr(bucket_expr))
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(expr(f"sum({value_expr}) AS _total"))
        .select(*keys, "_bucket", F.sum("_total").over(offset_window).alias("_offset"))
    )
    bucket_window = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.withColumn("_within", expr(f"sum({value_expr})").over(bucket_window))
        .join(offsets, [*keys, "_bucket"], "left")
        .withColumn(name, expr("coalesce(_offset, 0) + _within"))
        .drop("_bucket", "_offset", "_within")
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Number each group's rows from 1, like ``row_number``, but distribute large groups across tasks.

    Range partitions serve as buckets. They are checkpointed because resampling could change their boundaries.
    """
    partitioned = checkpoint(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    return with_running_total(partitioned, keys, order, "_range", "1", name).drop(
        "_range"
    )


def fits_broadcast(rows: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> bool:
    """Check whether ``rows`` fits the broadcast threshold, using its measured JSON size rather than an estimate."""
    return (
        rows.selectExpr("coalesce(sum(octet_length(to_json(struct(*)))), 0)").first()[0]
        <= broadcast_bytes
    )


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop non-matching rows before a shuffle join with ``keys``, where this is possible without a shuffle.

    The first column of ``keys`` must be a string. For small key sets, only that column is filtered on.
    """
    key_col = keys.columns[0]
    key_rows = keys.select(key_col).dropna().take(MAX_LISTED_KEYS + 1)
    if len(key_rows) <= MAX_LISTED_KEYS:
        return rows.filter(
            f"{key_col} IN ({literals(sorted({key for (key,) in key_rows}))})"
            if key_rows
            else "false"
        )
    return (
        rows.join(broadcast(keys), keys.columns, "left_semi")
        if fits_broadcast(keys)
        else rows
    )


def semi_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return only the rows that match ``keys``, regardless of the number of keys."""
    return prefilter_by_keys(rows, keys).join(keys, keys.columns, "left_semi")


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key.

    The lookup table is broadcast if its measured size is small enough. Otherwise the rows are salted by the
    ``spread_by`` expressions, and each lookup row is replicated only to the salts that occur for its key.
    """
    lookup = checkpoint(lookup)
    if fits_broadcast(lookup, broadcast_bytes):
        return rows.join(broadcast(lookup), key, how)
    salted = rows.withColumn("_salt", expr(f"pmod(xxhash64({spread_by}), {SALTS})"))
    replicated_lookup = (
        salted.select(key, "_salt").distinct().join(lookup.hint("merge"), key)
    )
    return salted.join(replicated_lookup.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )


def with_stable_row_id(scan_df: DataFrame, name: str) -> DataFrame:
    """Add a positional row id to a table scan. It distinguishes duplicate rows and is stable across task retries."""
    return scan_df.withColumn(name, monotonically_increasing_id())


def skewed_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_condition: str = "true",
    rows_per_salt: int = 1000,
    spread_by: str | None = None,
) -> DataFrame:
    """Left join two table scans whose join key may be skewed on either or both sides.

    Hot keys are salted on each side, and each salt bucket is replicated to every bucket of the other side; all
    other keys join as usual. Salts are derived from row position in the scan. If the left side is not a scan,
    pass ``spread_by``: expressions that distinguish its rows, such as row ids retained from a scan.
    Left rows that fail ``left_condition`` or have a null key remain unmatched but are still salted.
    """
    tagged_keys = left.selectExpr(key, "true AS is_left").union(
        right.selectExpr(key, "false AS is_left")
    )
    left_salt_count, right_salt_count = (
        f"least(greatest(ceil(count_if({side}) / {rows_per_salt}), 1), {SALTS})"
        for side in ("is_left", "NOT is_left")
    )
    hot_keys = checkpoint(
        tagged_keys.groupBy(col(key).alias("_frequent"))
        .agg(
            expr(f"{left_salt_count} AS _left_parts"),
            expr(f"{right_salt_count} AS _right_parts"),
        )
        .filter("_left_parts * _right_parts > 1")
        .orderBy(expr("_left_parts * _right_parts").desc(), "_frequent")
        .limit(MAX_SALTED_KEYS)
    )
    if left_condition == "true" and hot_keys.isEmpty():
        return left.join(right, key, "left")

    def salt_and_replicate(
        rows: DataFrame, side: str, salt_by: str, other_side: str, match_condition: str
    ) -> DataFrame:
        other_salts = f"sequence(0L, coalesce(_{other_side}_parts, 1) - 1)"
        return rows.join(
            broadcast(hot_keys), expr(f"{key} <=> _frequent"), "left"
        ).selectExpr(
            "* EXCEPT (_frequent, _left_parts)",
            f"pmod(xxhash64({salt_by}), coalesce(_{side}_parts, 1)) AS _{side}_part",
            f"explode(IF({match_condition}, {other_salts}, array(-1L))) AS _{other_side}_part",
        )

    left = left if spread_by else with_stable_row_id(left, "_left_place")
    left = salt_and_replicate(
        left,
        "left",
        spread_by or "_left_place",
        "right",
        f"{key} IS NOT NULL AND ({left_condition})",
    )
    right = salt_and_replicate(
        with_stable_row_id(right.dropna(subset=key), "_place"),
        "right",
        "_place",
        "left",
        "true",
    ).drop("_right_parts")
    return (
        left.join(right, [key, "_left_part", "_right_part"], "left")
        .filter(
            "_place IS NOT NULL OR coalesce(_right_parts, 1) = 1 OR _right_part = -1"
        )
        .drop("_left_part", "_right_part", "_right_parts", "_left_place", "_place")
    )
