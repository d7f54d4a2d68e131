"""Synthetic texts and DataFrames for tests."""

import random

import pyarrow as pa
from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "  Two  spaces,\tand a tab.\r\n",
    "It's 12,345.6 — naïve CAFÉ ΟΔΟΣ İstanbul",
    "e\u0301 \u0301 no\u00a0break\u2003em\u0085next \x1c\x00\ufeff",
    "漢字とかな 한글 🙂👩\u200d🔬 \U0010ffff \ufffd",
    "<|endoftext|> a<|startoftext|>b <s> </s> <unk> <0x41>",
    "▁ marks▁▁and" + " " * 70 + "blanks",
    "x" * 5000,
    "internationalisation" * 9,
]

_FRAGMENT_STRATEGY = strategies.sampled_from(
    [*" \n ́▁Σİ.!$", "  ", "'s", "the", "Word", "<|endoftext|>"]
)
EDGE_CASE_TEXT_STRATEGY = strategies.lists(
    strategies.text(max_size=4) | _FRAGMENT_STRATEGY, max_size=25
).map("".join)

# Names that operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "id key row node size ids kept origin rank score vector label tile n_tokens _salt a.b".split()


def words(n_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sta ver tion the an ul bo".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(n_words: int, seed: int) -> str:
    return " ".join(words(n_words, seed))


def table(
    spark: SparkSession, rows: list[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns that expose column name collisions."""
    columns = [
        pa.array([row[index] for row in rows], dtype)
        for index, dtype in enumerate(column_types.values())
    ]
    conflicting_columns = {
        name: lit("in the way")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in column_types
    }
    return (
        spark.createDataFrame(pa.table(columns, list(column_types)))
        .withColumns(conflicting_columns)
        .coalesce(3)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, list(rows), doc_id=pa.int64(), text=pa.string())


def components_of(nodes, edges) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    component_ids = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if component_ids[a] != component_ids[b]:
                component_ids[a] = component_ids[b] = min(
                    component_ids[a], component_ids[b]
                )
                changed = True
    return component_ids
