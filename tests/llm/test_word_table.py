import numpy as np
import pyarrow as pa
from hypothesis import given, settings, strategies

from cohortfuse.llm.arrays import split_words, hash_words
from cohortfuse.llm.word_table import MAX_WORD_BYTES, MISSING, IdCache, WordTable
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text

WORD_LIST_STRATEGY = strategies.lists(
    strategies.text("a\x00é", max_size=34), unique=True
)


@settings(deadline=None)
@given(WORD_LIST_STRATEGY, WORD_LIST_STRATEGY)
def test_word_table_matches_dict_for_short_words(stored_words, lookup_words):
    table = WordTable(len(stored_words))
    table.put(pa.array(stored_words, pa.string()), np.arange(len(stored_words)))
    expected = {
        word: value
        for value, word in enumerate(stored_words)
        if len(word.encode()) <= MAX_WORD_BYTES
    }
    actual = table.get(pa.array(stored_words + lookup_words, pa.string()))
    assert actual.tolist() == [
        expected.get(word, MISSING) for word in stored_words + lookup_words
    ]


@settings(deadline=None)
@given(WORD_LIST_STRATEGY)
def test_word_hashes_are_distinct_and_independent_of_batch(words):
    hashes = hash_words(pa.array(words, pa.string())).tolist()
    assert len(set(hashes)) == len(words)
    assert hashes == [hash_words(pa.array([word]))[0] for word in words]


def test_cache_encodes_each_word_once_and_handles_overflow():
    encoded_words = []

    def encode_as_bytes(words: pa.Array) -> pa.Array:
        encoded_words.extend(words.to_pylist())
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    texts = pa.array([generate_text(300, 1), *EDGE_CASE_TEXTS])
    expected = [
        list(b"".join((text or "").encode().split())) for text in texts.to_pylist()
    ]
    small_cache = IdCache(split_words, encode_as_bytes, capacity=7)
    assert [small_cache.ids(texts).to_pylist() for _ in range(3)] == [expected] * 3

    encoded_words.clear()
    large_cache = IdCache(split_words, encode_as_bytes, capacity=1000)
    assert [large_cache.ids(texts[:1]).to_pylist() for _ in range(2)] == [
        expected[:1]
    ] * 2
    assert sorted(encoded_words) == sorted(set(texts[0].as_py().split()))
