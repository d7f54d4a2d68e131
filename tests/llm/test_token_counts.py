import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer, normalizers

from cohortfuse.llm.pre_tokens import LibraryTokenizer, make_tokenizer_factory
from cohortfuse.llm.queries import vocabulary_file
from cohortfuse.llm.token_counts import count_tokens, build_frequent_word_table
from cohortfuse.llm.word_table import MISSING, IdCache
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_TEXT_STRATEGY,
    documents,
    generate_text,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    generate_text(40_000, 1),
    *(generate_text(50, seed) for seed in range(30)),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def cached_and_plain(request) -> tuple[IdCache, Tokenizer]:
    tokenizer = make_tokenizer_factory(vocabulary_file(request.param))()
    assert len(tokenizer.cut(pa.array(["three short words"])).flatten()) == 3
    return IdCache(tokenizer.cut, tokenizer.encode, 500), Tokenizer.from_file(
        vocabulary_file(request.param)
    )


@settings(deadline=None, max_examples=300)
@given(texts=strategies.lists(EDGE_CASE_TEXT_STRATEGY, max_size=5))
def test_pre_tokenization_preserves_token_ids(cached_and_plain, texts):
    cache, reference_tokenizer = cached_and_plain
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert cache.ids(pa.array(texts, pa.string())).to_pylist() == expected


def test_texts_are_not_split_for_context_dependent_tokenizer(word_file):
    tokenizer = Tokenizer.from_file(word_file)
    tokenizer.normalizer = normalizers.Prepend("opening ")
    assert LibraryTokenizer(tokenizer.to_str().encode()).cut(
        pa.array(["a b", None])
    ).to_pylist() == [["a b"], [""]]


@pytest.mark.parametrize("tiers", [{}, {"frequent_words": 5, "cached_words": 9}])
def test_counts_match_reference_regardless_of_cache_tier_sizes(
    spark, word_file, word_library, tiers
):
    rows = [(7, text) for text in TEXTS] + [(None, "no id")]
    counts_df = count_tokens(documents(spark, rows), word_file, **tiers)
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()
    actual = counts_df.collect()
    assert [(row.doc_id, row.text) for row in actual] == rows
    for row in actual:
        assert row.n_tokens == len(
            word_library.encode(row.text or "", add_special_tokens=False).ids
        )
        assert (row.n_bytes, row.key) == (len((row.text or "").encode()), "in the way")


def test_counts_tokens_with_sentencepiece_model(spark, piece_file, piece_library):
    actual = (
        count_tokens(documents(spark, enumerate(TEXTS)), piece_file)
        .select("n_tokens")
        .collect()
    )
    assert [row.n_tokens for row in actual] == [
        len(piece_library.encode(text or "")) for text in TEXTS
    ]


def test_broadcast_tier_contains_most_frequent_pre_tokens(spark, word_file):
    texts_df = documents(
        spark, [(1, "the the the 1234 1234 1234 1234 cat cat dog")]
    ).select("text")
    frequent_words = build_frequent_word_table(
        texts_df, make_tokenizer_factory(word_file)(), capacity=2
    )
    assert frequent_words.get(pa.array(["1234", "the", "cat", "dog"])).tolist() == [
        4,
        1,
        MISSING,
        MISSING,
    ]


def test_empty_input_returns_no_counts(spark, word_file):
    assert (
        count_tokens(documents(spark, []), word_file)
        .select("n_bytes", "n_tokens")
        .collect()
        == []
    )
