"""Tokenizers with separate pre-tokenization and encoding steps, so that encoding can be cached."""

import os
import string
from collections.abc import Callable
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cohortfuse.llm.arrays import (
    as_lists,
    split_between_bytes,
    list_offsets,
    split_words,
)
from cohortfuse.llm.pieces import PieceModel

_WORDS_PER_BATCH = 256
# Punctuation that may be split from a word. Apostrophes, pipes and brackets also occur in pre-tokens and added tokens.
_PUNCTUATION = '.,;:!?)"*#%&$'
# Texts used to detect whether a split changes the tokenizer's output.
_PROBE_TEXTS = [
    "a b of the",
    " ".join(f"word{mark} Word{mark * 2}on" for mark in _PUNCTUATION),
    " Two  words \n",
    "it's 12 345,\tso.\r\n\n End ",
    "x\x0by\x0cz ́   ΟΔΟΣ é 漢 字",
]


class LibraryTokenizer:
    """Wraps a Hugging Face ``tokenizers`` tokenizer, with no added special tokens, truncation or padding.

    Uses the finest split that leaves the probe texts' ids unchanged: on whitespace and before punctuation, on
    whitespace, before spaces, or no split.
    """

    def __init__(self, tokenizer_json: bytes):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_buffer(tokenizer_json)
        self._library.no_truncation()
        self._library.no_padding()
        added_token_probes = [
            f"a {token.content} b"
            for token in self._library.get_added_tokens_decoder().values()
        ]
        probes = pa.array(_PROBE_TEXTS + added_token_probes)
        expected = self._encode_each(probes).flatten()
        splitters = (
            _split_words_and_punctuation,
            split_words,
            _split_before_spaces,
            _no_split,
        )
        self.cut = next(
            split
            for split in splitters
            if self._encode_each(split(probes).flatten()).flatten() == expected
        )
        suffix = getattr(self._library.model, "end_of_word_suffix", None)
        vocabulary = (
            self._library.get_vocab() if suffix and self.cut in splitters[:2] else {}
        )
        self._word_ends = np.array(
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ],
            np.int32,
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-token.

        The library spends half its time on per-text overhead. When word boundaries can be recovered from the ids,
        alphabetic words are therefore concatenated and encoded in batches.
        """
        is_batchable = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False) & (
            len(self._word_ends) > 0
        )
        batchable_idx = np.flatnonzero(is_batchable)
        other_idx = np.flatnonzero(~is_batchable)
        batches = as_lists(
            words.take(batchable_idx).cast(pa.string()),
            np.r_[: len(batchable_idx) : _WORDS_PER_BATCH, len(batchable_idx)],
        )
        ids = self._encode_each(pc.binary_join(batches, " ")).flatten()
        end_offsets = np.flatnonzero(np.isin(ids.to_numpy(), self._word_ends)) + 1
        if len(end_offsets) != len(batchable_idx):
            return self._encode_each(words)
        id_lists = pa.concat_arrays(
            [
                as_lists(ids, np.r_[0, end_offsets]),
                self._encode_each(words.take(other_idx)),
            ]
        )
        return id_lists.take(np.argsort(np.r_[batchable_idx, other_idx]))

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        ids = []
        for batch in batched(texts.to_pylist(), _WORDS_PER_BATCH):
            encodings = self._library.encode_batch_fast(batch, add_special_tokens=False)
            ids.append(
                pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
            )
        return pa.chunked_array(ids, pa.list_(pa.int32())).combine_chunks()


def make_tokenizer_factory(
    tokenizer_file: str,
) -> Callable[[], LibraryTokenizer | PieceModel]:
    """Read a ``.json`` or ``.model`` file and return a tokenizer factory that works without access to the file."""
    path = Path(tokenizer_file)
    classes_by_suffix = {".json": LibraryTokenizer, ".model": PieceModel}
    if path.suffix not in classes_by_suffix:
        raise ValueError(
            f"A tokenizer file ends in {' or '.join(classes_by_suffix)}, unlike {path.name}."
        )
    return partial(classes_by_suffix[path.suffix], path.read_bytes())


def _split_words_and_punctuation(texts: pa.Array) -> pa.ListArray:
    split_table = np.zeros((256, 256), bool)
    split_table[
        np.ix_(list(string.ascii_letters.encode()), list(_PUNCTUATION.encode()))
    ] = True
    words = split_words(texts)
    parts = split_between_bytes(words.flatten(), split_table)
    return as_lists(parts.flatten(), list_offsets(parts)[list_offsets(words)])


def _split_before_spaces(texts: pa.Array) -> pa.ListArray:
    split_table = np.zeros((256, 256), bool)
    split_table[ord("!") : ord("~") + 1, ord(" ")] = True
    return split_between_bytes(texts, split_table)


def _no_split(texts: pa.Array) -> pa.ListArray:
    return as_lists(texts.fill_null(""), np.arange(len(texts) + 1))
