"""Near-duplicate text detection using a chosen-path set similarity join on MinHash signatures.

1. Compute a sketch of each text, and deduplicate texts with identical shingle sets.
2. Partition the documents by their MinHash values in independent trees. Only node and document ids are shuffled.
3. Compare all pairs of signatures within small nodes. Split oversized nodes further.
4. Join the candidates back to their texts, and verify them on their full shingle sets.

Splitting cannot break up a large cluster of near-duplicates. Oversized nodes are therefore first compared in random
chunks, which takes linear time. After that, members of a node's largest cluster need not be compared with each other.
Comparisons return spanning edges, at most one per document compared, and never all pairs.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, struct, xxhash64

from cohortfuse.llm import path_trees
from cohortfuse.llm.arrays import as_bytes, list_offsets, chunk_row_ranges
from cohortfuse.llm.components import find_connected_components
from cohortfuse.llm.shingles import (
    SKETCH_TYPE,
    SIGNATURE_LENGTH,
    intersection_sizes,
    shingle_sets,
    sketch,
)
from cohortfuse.llm.tasks import SLICE_SIZE, column, apply_in_slices
from cohortfuse.llm.tiles import replicate_to_tiles, link_tile
from cohortfuse.operators.skew import broadcast_or_salted_join
from cohortfuse.runtime import checkpoint

NODE_LIMIT = 1000
# When texts are assigned to blocks, those with more shingles than this get a proportionally higher weight.
_BASELINE_SHINGLES = 500
_TEXT_WEIGHT = f"greatest(n_shingles / {_BASELINE_SHINGLES}, 1)"
# Maximum number of hot nodes, and the fraction of documents sampled to detect them. These only affect load balancing.
_MAX_HOT_NODES = 100_000
_SCOUTED_SHARE = 1 / 256


def near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.99,
    doc_id: str = "doc_id",
    text: str = "text",
    node_limit: int = NODE_LIMIT,
    seed: int = 0,
) -> DataFrame:
    """Cluster texts whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: its id, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``kept`` (whether that is the row's own id).

    Every match is verified on the full sets, and identical sets always match. ``recall`` is the probability of finding
    a worst-case pair: one exactly at the threshold, in nodes so large that they are split down to the last level.
    Elsewhere the default misses about one such pair in 100,000, and more similar pairs far less often.

    A text with fewer than ``shingle_words`` words is a single shingle. Texts that are null or have no words never
    match; neither do rows with a null id, which are kept. Duplicate rows get the same result, and different texts
    that share an id may connect their components through it.
    """
    num_trees = path_trees.trees_for_recall(threshold, recall)
    texts = documents.select(
        column(doc_id).cast("long").alias("id"),
        column(text).cast("string").alias("text"),
    )
    sketch_col = apply_in_slices(
        partial(sketch, width=shingle_words, seed=seed), SKETCH_TYPE, col("text")
    )
    sketches = checkpoint(
        texts.select("id", sketch_col.alias("sketch")).select("id", "sketch.*")
    )
    distinct_sketches = checkpoint(
        sketches.filter("n_shingles > 0 AND id IS NOT NULL")
        .groupBy("fingerprint", "n_shingles", "signature")
        .agg(expr("min(id) AS id"), expr("count(*) AS copies"))
    )
    edges = _ChosenPathJoin(
        texts, distinct_sketches, threshold, shingle_words, node_limit
    ).links(num_trees, seed)
    duplicate_groups = (
        distinct_sketches.select("id", "fingerprint", "copies")
        .join(find_connected_components(edges), "id", "left")
        .filter("copies > 1 OR component != id")
        .selectExpr("fingerprint", "coalesce(component, id) AS component")
    )
    return broadcast_or_salted_join(
        sketches.drop("signature"),
        duplicate_groups,
        "fingerprint",
        spread_by="id",
        how="left",
    ).select(
        col("id").alias(doc_id),
        "n_shingles",
        expr("IF(component < id, component, id) AS component_id"),
        expr("coalesce(component = id, true) AS kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """Return the row with the smallest id, unchanged, from each cluster ``near_duplicates`` finds with ``options``.

    Ids may be duplicated or null. Rows with the same id and text count as one, and different texts that share an id
    are evaluated independently. A row with a null id is kept only if no row in its cluster has an id.
    """
    rows = documents.select(
        column(doc_id).cast("long"), column(text), struct("*")
    ).toDF("id", "text", "row")
    if not rows.groupBy("id").count().filter("count > 1 OR id IS NULL").isEmpty():
        return _deduplicate_by_content(rows, options)
    duplicates = (
        near_duplicates(rows, doc_id="id", **options)
        .filter("NOT kept")
        .selectExpr("id", "true AS dropped")
    )
    return (
        broadcast_or_salted_join(rows, duplicates, "id", spread_by="id", how="left")
        .filter("dropped IS NULL")
        .select("row.*")
    )


def _deduplicate_by_content(rows: DataFrame, options: dict) -> DataFrame:
    """Deduplicate using a hash of id and text as a surrogate key. This costs one shuffle of the distinct rows."""
    keyed_rows = rows.withColumn("name", xxhash64("id", "text"))
    components = (
        near_duplicates(keyed_rows, doc_id="name", **options)
        .select("name", "component_id")
        .distinct()
    )
    members = keyed_rows.select("name", "id").distinct().join(components, "name")
    canonical_keys = members.groupBy("component_id").agg(
        expr("min_by(name, struct(id IS NULL, id, name)) AS name")
    )
    distinct_rows = keyed_rows.groupBy("name").agg(
        expr("min_by(row, xxhash64(string(row))) AS row")
    )
    return distinct_rows.join(canonical_keys.hint("merge"), "name").select("row.*")


class _ChosenPathJoin:
    """Implements steps 2 to 4 of the module docstring. A *member* is a row of ``node``, ``id`` and ``n_shingles``."""

    def __init__(
        self,
        texts: DataFrame,
        sketches: DataFrame,
        threshold: float,
        shingle_words: int,
        node_limit: int,
    ):
        self._texts = texts
        self._signatures = sketches.select("id", "signature")
        self._sets = sketches.select("id", "n_shingles", "signature")
        self._threshold = threshold
        self._node_limit = node_limit
        ratio = Fraction(threshold).limit_denominator(1_000_000)
        self._by_signature = partial(
            _build_signature_predicate,
            ratio,
            path_trees.min_signature_matches(threshold),
        )
        self._by_full_set = partial(_build_jaccard_predicate, ratio, shingle_words)

    def links(self, num_trees: int, seed: int) -> DataFrame:
        members = checkpoint(
            self._distinct_nodes(checkpoint(self._members_in_company(num_trees, seed)))
        )
        small, oversized = (
            members.filter(f"size {op} {self._node_limit}") for op in ("<=", ">")
        )
        leaves = small.selectExpr("node", "id", "n_shingles", "true AS home")
        if oversized.isEmpty():
            return self._confirm(
                self._candidates(leaves).selectExpr("*", "true AS home")
            )

        cluster_edges = self._confirm(self._chunks(oversized))
        clusters = checkpoint(find_connected_components(cluster_edges))
        leaves = reduce(
            DataFrame.unionByName,
            self._branch(oversized.drop("size"), clusters),
            leaves,
        )
        candidates = _mark_largest_cluster(self._candidates(leaves), clusters).drop(
            "strangers"
        )
        return cluster_edges.union(self._confirm(candidates))

    def _descend(self, members: DataFrame) -> DataFrame:
        return path_trees.descend(members, self._threshold).select(
            "node", "id", "n_shingles"
        )

    def _members_in_company(self, num_trees: int, seed: int) -> DataFrame:
        """Return the members of the first step's nodes that contain more than one document.

        Most nodes of most documents are singletons, which are filtered out after a single shuffle. Hot nodes are
        known to have multiple members, so they are salted instead of being counted in one partition.
        """
        sampled_members, members = (
            self._descend(path_trees.assign_root_nodes(sketches, num_trees, seed))
            for sketches in (self._sets.sample(_SCOUTED_SHARE, seed), self._sets)
        )
        hot_nodes = (
            sampled_members.groupBy("node")
            .count()
            .filter("count > 3")
            .orderBy(desc("count"), "node")
            .limit(_MAX_HOT_NODES)
        )
        return (
            members.join(broadcast(hot_nodes), "node", "left")
            .selectExpr(
                "node", "id", "n_shingles", "IF(count IS NULL, NULL, id) AS salt"
            )
            .selectExpr(
                "*",
                "count(*) OVER (PARTITION BY node, salt) > 1 OR salt IS NOT NULL AS has_company",
            )
            .filter("has_company")
            .select(members.columns)
        )

    def _distinct_nodes(self, members: DataFrame) -> DataFrame:
        """Add each member's node ``size``, and deduplicate small nodes that have identical members."""
        sizes = members.groupBy("node").agg(
            expr("count(*) AS size"), expr("bit_xor(xxhash64(id)) AS content")
        )
        node_groups = sizes.groupBy(
            "size", expr(f"IF(size > {self._node_limit}, node, content)")
        )
        return broadcast_or_salted_join(
            members,
            node_groups.agg(expr("min(node) AS node")).select("node", "size"),
            "node",
            "id",
        )

    def _chunks(self, oversized: DataFrame) -> DataFrame:
        """Assign each document to a chunk of its largest node, and to one of a random node to connect the chunks."""
        choices = oversized.groupBy("id", "n_shingles").agg(
            expr("max(struct(size, node)) AS largest"),
            expr("min_by(struct(size, node), xxhash64(id, node)) AS random"),
        )
        chunk_expr = f"xxhash64(choice.node, pmod(xxhash64(id, turn), ceil(choice.size / {self._node_limit})))"
        assignments = choices.selectExpr(
            "id", "n_shingles", "posexplode(array(largest, random)) AS (turn, choice)"
        )
        return checkpoint(
            assignments.selectExpr(
                f"{chunk_expr} AS node", "id", "n_shingles", "true AS home"
            )
        )

    def _branch(self, oversized: DataFrame, clusters: DataFrame) -> Iterator[DataFrame]:
        """Split nodes until few of their members are outside the largest cluster, and yield the resulting leaves.

        Nodes that are still oversized at the last level are also yielded, and so are compared exhaustively.
        """
        for level in range(
            path_trees.LEVELS_PER_STEP,
            path_trees.LAST_LEVEL + 1,
            path_trees.LEVELS_PER_STEP,
        ):
            members = _mark_largest_cluster(oversized, clusters)
            is_leaf = expr(
                f"strangers <= {self._node_limit} OR {level == path_trees.LAST_LEVEL}"
            )
            yield members.filter(is_leaf).drop("strangers")
            if members.filter(~is_leaf).isEmpty():
                return
            oversized = self._descend(
                members.filter(~is_leaf).join(self._signatures, "id")
            )

    def _candidates(self, leaves: DataFrame) -> DataFrame:
        """Group documents connected by signature matches into new nodes, each keyed by its smallest ``home`` id.

        Different trees mostly produce the same keys, so a text is fetched about once rather than once per tree.
        """
        tiles = replicate_to_tiles(leaves, "node", self._node_limit)
        matches = _compare_tiles(tiles, self._signatures, self._by_signature)
        return checkpoint(
            matches.selectExpr("root AS node", "id", "n_shingles").distinct()
        )

    def _confirm(self, members: DataFrame) -> DataFrame:
        tiles = replicate_to_tiles(members, "node", self._node_limit, _TEXT_WEIGHT)
        matches = _compare_tiles(tiles, self._texts, self._by_full_set)
        return checkpoint(
            matches.filter("id != root").selectExpr("id AS a", "root AS b").distinct()
        )


def _mark_largest_cluster(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Set ``home`` to false for each node's largest cluster, count the other members, and drop single-cluster nodes."""
    members = broadcast_or_salted_join(
        members, clusters, "id", spread_by="node", how="left"
    )
    members = members.selectExpr(
        "node", "id", "n_shingles", "coalesce(component, id) AS family"
    )
    node_stats = (
        members.groupBy("node", "family")
        .count()
        .groupBy("node")
        .agg(
            expr("max(struct(count, family)).family AS main"),
            expr("sum(count) - max(count) AS strangers"),
        )
    )
    multi_cluster_members = broadcast_or_salted_join(
        members, node_stats.filter("strangers > 0"), "node", spread_by="id"
    )
    return checkpoint(
        multi_cluster_members.selectExpr(
            "node", "id", "n_shingles", "family != main AS home", "strangers"
        )
    )


def _compare_tiles(
    tiles: DataFrame, contents: DataFrame, prepare_test: Callable
) -> DataFrame:
    """Join tiles to their signatures or texts, and return each matched document with its ``root`` in the tile."""
    tiles_by_id = tiles.groupBy("id").agg(
        expr("collect_set(struct(tile, is_inner, n_shingles)) AS places")
    )
    joined = broadcast_or_salted_join(
        contents.toDF("id", "content"), tiles_by_id, "id", spread_by="id"
    )
    rows_expr = "sort_array(collect_set(struct(NOT is_inner AS is_outer, id, n_shingles, content))) AS rows"
    rows_by_tile = (
        joined.selectExpr("id", "content", "inline(places)")
        .groupBy("tile")
        .agg(expr(rows_expr))
    )
    link_batches = partial(_link_tiles, prepare_test)
    return rows_by_tile.select("tile.diagonal", "rows").mapInArrow(
        link_batches, "id long, n_shingles long, root long"
    )


def _link_tiles(
    prepare_test: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        content_offsets = as_bytes(batch["rows"].flatten().field("content"))[1]
        for start, end in chunk_row_ranges(
            content_offsets[list_offsets(batch["rows"])], SLICE_SIZE
        ):
            yield _link_tile_chunk(prepare_test, batch[start:end])


def _link_tile_chunk(prepare_test: Callable, tiles: pa.RecordBatch) -> pa.RecordBatch:
    """Match documents within each tile. Contents are preprocessed in bulk because most tiles hold only one pair."""
    *metadata, contents = tiles["rows"].flatten().flatten()
    is_outer, ids, sizes = (
        values.to_numpy(zero_copy_only=False) for values in metadata
    )
    make_predicate = prepare_test(contents, sizes)
    offsets = list_offsets(tiles["rows"]).tolist()
    roots = ids.copy()
    match_counts = np.zeros_like(ids)
    weights = np.ones_like(ids)
    for tile, is_diagonal in zip(
        map(slice, offsets, offsets[1:]), tiles["diagonal"].to_pylist()
    ):
        num_inner = np.count_nonzero(~is_outer[tile])
        labels, match_counts[tile] = link_tile(
            weights[tile], num_inner, is_diagonal, make_predicate(tile, num_inner)
        )
        roots[tile] = ids[tile][labels]
    return pa.record_batch({"id": ids, "n_shingles": sizes, "root": roots}).filter(
        match_counts > 0
    )


def _build_signature_predicate(
    ratio: Fraction, agreement: int, signatures: pa.Array, all_sizes: np.ndarray
) -> Callable:
    """Return a factory of per-tile predicates that require compatible set sizes and enough matching MinHash values."""
    all_minhashes = as_bytes(signatures)[0].view("<u2").reshape(-1, SIGNATURE_LENGTH)

    def make_predicate(tile: slice, _: int) -> Callable:
        minhashes = all_minhashes[tile]
        sizes = all_sizes[tile]

        def may_be_similar(rows: slice, columns: slice) -> np.ndarray:
            match_counts = np.bitwise_count(
                (minhashes[rows, None] == minhashes[columns]).view(np.uint64)
            )
            min_sizes, max_sizes = (
                ufunc.outer(sizes[rows], sizes[columns])
                for ufunc in (np.minimum, np.maximum)
            )
            return (
                match_counts.sum(axis=2, dtype=np.uint8) >= agreement
            ) & _meets_threshold(ratio, min_sizes, max_sizes)

        return may_be_similar

    return make_predicate


def _build_jaccard_predicate(
    ratio: Fraction, shingle_words: int, texts: pa.Array, _: np.ndarray
) -> Callable:
    shingles, all_offsets = shingle_sets(texts, shingle_words)

    def make_predicate(tile: slice, num_inner: int) -> Callable:
        offsets = all_offsets[tile.start : tile.stop + 1]
        sizes = np.diff(offsets)
        overlaps = intersection_sizes(
            shingles[offsets[0] : offsets[-1]], offsets - offsets[0], num_inner
        )

        def are_similar(rows: slice, columns: slice) -> np.ndarray:
            overlap = overlaps[rows, columns].astype(np.int64)
            return (overlap > 0) & _meets_threshold(
                ratio, overlap, sizes[rows, None] + sizes[columns] - overlap
            )

        return are_similar

    return make_predicate


def _meets_threshold(
    ratio: Fraction, numerator: np.ndarray, denominator: np.ndarray
) -> np.ndarray:
    return numerator * ratio.denominator >= denominator * ratio.numerator
