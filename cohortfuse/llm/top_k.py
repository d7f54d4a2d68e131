"""Exact top-k search by inner product, with one KD-tree per shard.

Vectors are hash-partitioned by id, so shards stay balanced even when many vectors are similar. Shards are searched in
geometrically growing batches. Each query's current kth score is carried over as a threshold to the next batch, and
between trees within a task. It prunes the traversal and filters candidates before the shuffle. Because shards are
random, each batch adds about the same number of candidates per query, so the total is logarithmic in the table size.

Each task processes a forest of trees and a block of queries, both of bounded size. Neither side is broadcast.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, transform, when

from cohortfuse.llm.arrays import as_matrix
from cohortfuse.llm.kd_tree import NO_SCORE, KDTree, build_tree, search_forest
from cohortfuse.llm.tasks import column
from cohortfuse.runtime import checkpoint

SHARD_ROWS = 8192
QUERY_ROWS = 4096
LEAF_ROWS = 256
# Approximate maximum number of vector components (32 MB) per forest and per query block.
TASK_VALUES = 1 << 22
_SHARD_BATCH_GROWTH = 16

_IS_VALID_VECTOR = """id IS NOT NULL AND size(vector) > 0
    AND aggregate(vector, 0D, (total, x) -> total + double(x) * x) < 9.2e18"""
_RANK = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id)"
_MATCHES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.int64()}
)


def quantise(vector: Column, scale: float) -> Column:
    """Quantise each component x to the integer floor(scale * x). Null and non-finite components become null."""
    doubles = vector.cast("array<double>")
    return transform(
        doubles, lambda x: when(F.abs(x) < math.inf, floor(x * float(scale)))
    )


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own: bool = False,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    shard_rows: int = SHARD_ROWS,
    query_rows: int = QUERY_ROWS,
    leaf_rows: int = LEAF_ROWS,
    task_values: int = TASK_VALUES,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, the vector id and ``score``.

    Both inputs need an id and an integer vector (see ``quantise``). Ties are broken by the smaller id. ``skip_own``
    excludes the vector with the same id as the query. Only vectors of equal dimension are compared. Rows are dropped
    if the id is null, or if the vector is null, is empty, contains a null, or has a squared norm of 9.2e18 or more,
    beyond which scores overflow. Rows are deduplicated by id, keeping the lexicographically smallest vector. The four
    size parameters affect only speed and memory; ``query_rows`` is the query batch size for tree traversal.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    vectors, queries = (
        _prepare_vectors(df, vec_id, embedding) for df in (vectors, queries)
    )
    size_exprs = "greatest(count(*), 1)", "coalesce(max(size(vector)), 1)"
    (num_vectors, vector_dim), (num_queries, query_dim) = (
        df.selectExpr(*size_exprs).first() for df in (vectors, queries)
    )
    num_shards = math.ceil(
        num_vectors / min(shard_rows, math.ceil(task_values / vector_dim))
    )
    sharded = vectors.groupBy(
        expr("size(vector) AS width"),
        expr(f"pmod(xxhash64(id), {num_shards}) AS shard"),
    )
    tree_schema = "width int, shard long, " + ", ".join(
        f"{name} array<long>" for name in KDTree._fields
    )
    trees = checkpoint(
        sharded.applyInArrow(
            lambda key, shard: _build_tree_row(key, shard, leaf_rows), tree_schema
        )
    )

    num_cores = vectors.sparkSession.sparkContext.defaultParallelism
    min_blocks = math.ceil(num_queries * query_dim / task_values)
    matches = queries.limit(0).selectExpr(
        "id AS query_id", "id", "0L AS score", "0 AS rank"
    )
    for shard_batch in _shard_batches(num_shards):
        # Split both sides enough to fit in memory, and further only to keep every core busy.
        num_forests = min(
            len(shard_batch),
            max(
                num_cores,
                math.ceil(
                    num_vectors
                    * vector_dim
                    * len(shard_batch)
                    / num_shards
                    / task_values
                ),
            ),
        )
        num_blocks = max(
            min_blocks, min(num_cores // num_forests, num_queries // query_rows)
        )
        kth_scores = matches.filter(f"rank = {k}").selectExpr(
            "query_id AS id", "score AS kth_score"
        )
        batch_trees = trees.filter(
            col("shard").between(shard_batch[0], shard_batch[-1])
        )
        candidates = _search(
            batch_trees,
            num_forests,
            queries.join(kth_scores, "id", "left"),
            num_blocks,
            k,
            skip_own,
            query_rows,
        )
        ranked = (
            matches.drop("rank").union(candidates).selectExpr("*", f"{_RANK} AS rank")
        )
        matches = checkpoint(ranked.filter(f"rank <= {k}"))
    return matches.select("query_id", "rank", col("id").alias(vec_id), "score")


def _shard_batches(num_shards: int) -> Iterator[range]:
    start, end = 0, 1
    while start < num_shards:
        yield range(start, min(end, num_shards))
        start, end = end, end * _SHARD_BATCH_GROWTH


def _prepare_vectors(df: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    df = df.select(
        column(vec_id).cast("long").alias("id"), column(embedding).alias("vector")
    )
    if dict(df.dtypes)["vector"] not in (
        "array<tinyint>",
        "array<smallint>",
        "array<int>",
        "array<bigint>",
    ):
        raise TypeError(f"{embedding} must hold lists of integers.")
    return checkpoint(
        df.filter(_IS_VALID_VECTOR)
        .groupBy("id")
        .agg(expr("min(CAST(vector AS array<long>)) AS vector"))
    )


def _build_tree_row(key: tuple, shard: pa.Table, leaf_rows: int) -> pa.Table:
    tree = build_tree(shard["id"].to_numpy(), as_matrix(shard["vector"]), leaf_rows)
    columns = [pa.repeat(value, 1) for value in key] + [
        pa.array([field.ravel()]) for field in tree
    ]
    return pa.table(columns, ["width", "shard", *KDTree._fields])


def _tree_from_row(row: pa.Table) -> KDTree:
    ids, *matrices = (row[name][0].values.to_numpy() for name in KDTree._fields)
    return KDTree(
        ids, *(matrix.reshape(-1, row["width"][0].as_py()) for matrix in matrices)
    )


def _search(
    trees: DataFrame,
    num_forests: int,
    queries: DataFrame,
    num_blocks: int,
    k: int,
    skip_own: bool,
    query_rows: int,
) -> DataFrame:
    """Return each query's top ``k`` matches per forest that score at least its ``kth_score``."""

    def search_block(forest: pa.Table, block: pa.Table) -> pa.Table:
        kd_trees = [_tree_from_row(forest.slice(row, 1)) for row in range(len(forest))]
        matches = [_MATCHES_SCHEMA.empty_table()]
        for batch in (
            block.slice(start, query_rows) for start in range(0, len(block), query_rows)
        ):
            query_ids = batch["id"].to_numpy()
            min_scores = batch["kth_score"].fill_null(NO_SCORE).to_numpy()
            scores, match_ids = search_forest(
                kd_trees,
                as_matrix(batch["vector"]),
                min_scores,
                k,
                query_ids if skip_own else None,
            )
            match_indices = np.nonzero(scores != NO_SCORE)
            matches.append(
                pa.table(
                    [
                        query_ids[match_indices[0]],
                        match_ids[match_indices],
                        scores[match_indices],
                    ],
                    schema=_MATCHES_SCHEMA,
                )
            )
        return pa.concat_tables(matches)

    # Give each (forest, block) pair its own task. Hash partitioning would put several expensive groups in one task.
    num_tasks = num_forests * num_blocks
    first_task = f"int(shard % {num_forests}) * {num_blocks}"
    task_trees = trees.selectExpr(
        "*", f"explode(sequence({first_task}, {first_task} + {num_blocks - 1})) AS task"
    )
    task_queries = queries.selectExpr(
        *("size(vector) AS width", "id", "vector", "kth_score"),
        f"explode(sequence(int(pmod(xxhash64(id, 1), {num_blocks})), {num_tasks - 1}, {num_blocks})) AS task",
    )
    task_trees, task_queries = (
        df.repartitionById(num_tasks, "task").groupBy("task", "width")
        for df in (task_trees, task_queries)
    )
    return task_trees.cogroup(task_queries).applyInArrow(
        search_block, "query_id long, id long, score long"
    )
