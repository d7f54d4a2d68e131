import re
from collections import Counter, defaultdict
from statistics import fmean, variance

import pyarrow as pa
import pytest

from cohortfuse.llm.mixing import (
    mix_sources,
    mixed_blocks,
    mixed_documents,
    permuted_index,
)
from tests.llm.made_up import table

# Document count per source, in code point order. Each word in ROWS encodes its document ID and position.
SOURCE_DOC_COUNTS = {"": 2, "Z": 30, "hot": 150, "tiny": 1, "é": 40, None: 20}
ROWS = [
    (
        doc_id,
        source,
        " \n".join(f"{doc_id}.{position}" for position in range(doc_id * 37 % 90 + 1)),
    )
    for doc_id, source in enumerate(Counter(SOURCE_DOC_COUNTS).elements())
] + [
    (900, "hot", None),
    (901, "hot", " \t"),
    (902, "hot", " ".join(f"902.{position}" for position in range(5000))),
]


def corpus(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), source=pa.string(), text=pa.string())


def compute_capped_allocation(sizes: dict, weights: dict) -> dict:
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        scale = remaining_budget / sum(
            weights[source] for source in sizes.keys() - capped
        )
        targets = {
            source: 3 * size if source in capped else weights[source] * scale
            for source, size in sizes.items()
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 3 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(corpus(spark, ROWS), (5, 2, 1), block_words=32, shard_blocks=50)


def test_sources_meet_capped_targets_and_documents_repeat_evenly(mix):
    rows_by_id = {row.doc_id: row for row in mix.documents.collect()}
    sizes = Counter()
    sampled_sizes = Counter()
    for doc_id, source, text in ROWS:
        assert (rows_by_id[doc_id].source, rows_by_id[doc_id].size) == (
            source,
            len((text or "").split()),
        )
        sizes[source] += rows_by_id[doc_id].size
        sampled_sizes[source] += rows_by_id[doc_id].taken
    targets = compute_capped_allocation(
        sizes, dict(zip(SOURCE_DOC_COUNTS, [5, 2, 1] * 2))
    )
    assert (
        len(rows_by_id) == len(ROWS)
        and targets["tiny"] == 3 * sizes["tiny"]
        and targets["hot"] < sizes["hot"]
    )
    for row in rows_by_id.values():
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert abs(sampled_sizes[row.source] - row.target) <= 0.5
        epochs = sampled_sizes[row.source] // row.source_size
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size


def test_blocks_and_documents_contain_exactly_the_planned_words(mix):
    blocks = mixed_blocks(mix).collect()
    rows = mixed_documents(mix).collect()
    texts_by_id = {row[0]: row[2] for row in ROWS}
    word_counts = Counter(word for block in blocks for word in block.words)
    assert word_counts == Counter(word for row in rows for word in row.text.split())
    planned_counts = dict(
        mix.documents.where("taken > 0").select("doc_id", "taken").collect()
    )
    assert (
        Counter(int(word.split(".")[0]) for word in word_counts.elements())
        == planned_counts
    )
    assert sorted(block.shard * 50 + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert sum(len(block.words) != 32 for block in blocks) <= 3 * len(SOURCE_DOC_COUNTS)
    assert all(
        row.text == texts_by_id[row.doc_id]
        for row in rows
        if len(row.text.split()) == len(texts_by_id[row.doc_id].split())
    )
    assert {row.key for row in rows} == {"in the way"}
    for block in blocks:
        locations = [tuple(map(int, word.split("."))) for word in block.words]
        assert all(
            successor in ((doc_id, position + 1), (successor[0], 0))
            for (doc_id, position), successor in zip(locations, locations[1:])
        )


def test_mix_is_independent_of_row_order_duplicates_and_join_strategy(
    spark, mix, no_broadcasts
):
    reordered_mix = mix_sources(
        corpus(spark, ROWS[::-1] + ROWS[:40]),
        (5, 2, 1),
        block_words=32,
        shard_blocks=50,
    )
    assert sorted(reordered_mix.spans.collect()) == sorted(mix.spans.collect())


def test_shard_counts_have_multinomial_mean_and_variance(spark):
    rows = [(None, source, "word " * 8000) for source in ("a", "b", "unweighted")]
    mix = mix_sources(
        corpus(spark, rows), {"a": 3, "b": 1}, share=0.5, block_words=1, shard_blocks=40
    )
    counts = defaultdict(lambda: [0] * 300)
    for shard, source, n_blocks in mix.shard_counts.collect():
        counts[source][shard] = n_blocks
    assert (set(counts), fmean(counts["a"]), fmean(counts["b"])) == ({"a", "b"}, 30, 10)
    assert variance(counts["a"]) == pytest.approx(40 * 0.75 * 0.25, rel=0.25)


def test_permuted_index_is_a_permutation_for_any_size(spark):
    indexes_df = spark.sql(
        "SELECT n, explode(sequence(0, n - 1)) AS i FROM VALUES 1, 2, 3, 64, 1000 AS sizes(n)"
    )
    rows = indexes_df.selectExpr(
        "n", "i", permuted_index("i", "n", "1"), permuted_index("i", "n", "2")
    ).collect()
    assert sorted((n, first) for n, _, first, _ in rows) == sorted(
        (n, i) for n, i, _, _ in rows
    )
    assert sum(first in (i, second) for _, i, first, second in rows) < 20


def test_query_plans_contain_no_python_udfs(mix):
    for df in (mix.documents, mixed_blocks(mix), mixed_documents(mix)):
        assert not re.search(
            "Python|Arrow|Pandas", df._jdf.queryExecution().executedPlan().toString()
        )


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "a", "")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    mix = mix_sources(corpus(spark, rows), (5, 2, 1))
    assert sorted(map(tuple, mix.documents.drop("source").collect())) == [
        (row[0], 0, 0, 0.0, 0) for row in rows
    ]
    assert mixed_documents(mix).collect() == []
