from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from sentencepiece import sentencepiece_model_pb2

from cohortfuse.llm import pieces
from cohortfuse.llm.pieces import (
    CheckedCodec,
    PieceModel,
    decode_pieces,
    encode_and_decode,
    encode_pieces,
)
from cohortfuse.llm.word_table import IdCache
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_TEXT_STRATEGY,
    documents,
    generate_text,
    table,
)

# Token IDs for special tokens, UTF-8 lead and continuation bytes, and runs of spaces, plus arbitrary IDs.
TOKEN_ID_STRATEGY = strategies.one_of(
    strategies.sampled_from(
        [0, 1, 2, 35, 133, 153, 175, 198, 229, 230, 240, 243, 259, 28705]
    ),
    strategies.integers(0, 31_999),
)
LONG_SEGMENT_STRATEGY = strategies.text("aeinrst", min_size=25, max_size=90)


@pytest.fixture(scope="module")
def model(piece_file) -> PieceModel:
    return PieceModel(Path(piece_file).read_bytes())


@settings(deadline=None, max_examples=300)
@given(
    texts=strategies.lists(
        strategies.one_of(EDGE_CASE_TEXT_STRATEGY, LONG_SEGMENT_STRATEGY), max_size=5
    )
)
def test_bpe_encoding_matches_sentencepiece(model, piece_library, texts):
    token_ids = IdCache(model.cut, model.encode, 100).ids(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == [piece_library.encode(text) for text in texts]


def test_tied_scores_merge_left_to_right(model, piece_library):
    texts = [" " * length + suffix for length in range(80) for suffix in ("", "a")]
    assert IdCache(model.cut, model.encode, 100).ids(
        pa.array(texts)
    ).to_pylist() == piece_library.encode(texts)


@settings(deadline=None, max_examples=500)
@given(
    lists=strategies.lists(
        strategies.lists(TOKEN_ID_STRATEGY, max_size=8), min_size=1, max_size=4
    )
)
def test_decoding_matches_sentencepiece(model, piece_library, lists):
    assert model.decode(pa.array(lists, pa.list_(pa.int32()))).to_pylist() == list(
        map(piece_library.decode, lists)
    )


def test_edge_case_rows_round_trip(spark, piece_file, piece_library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(400_000, 1), generate_text(20, 2)]),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
    ]
    actual = decode_pieces(
        encode_pieces(documents(spark, rows), piece_file), piece_file
    ).collect()
    assert [(row.doc_id, row.text) for row in actual] == rows
    assert encode_and_decode(documents(spark, rows), piece_file).collect() == actual
    for row in actual:
        assert row.ids == piece_library.encode(row.text or "")
        assert row.decoded == piece_library.decode(row.ids)


def test_decodes_null_and_out_of_range_ids(spark, piece_file, piece_library):
    ids_df = table(
        spark, [(None,), ([],), ([264, None, -1, 1 << 40],)], ids=pa.list_(pa.int64())
    )
    decoded = [
        row.decoded
        for row in decode_pieces(ids_df, piece_file, check_every=1).collect()
    ]
    assert decoded == ["", "", piece_library.decode([264, 0, 0, 0])]


def test_empty_input_returns_no_rows(spark, piece_file):
    assert (
        decode_pieces(
            encode_pieces(documents(spark, []), piece_file), piece_file
        ).collect()
        == []
    )


def test_raises_on_mismatch_with_sentencepiece(piece_file, monkeypatch):
    monkeypatch.setattr(pieces.BpeMerger, "merge", lambda _, symbols, offsets: symbols)
    with pytest.raises(RuntimeError, match="another result"):
        CheckedCodec(Path(piece_file).read_bytes(), 1).encode(pa.array(["unmerged"]))


def test_rejects_non_bpe_models(spark, piece_file, tmp_path):
    unigram = sentencepiece_model_pb2.ModelProto.FromString(
        Path(piece_file).read_bytes()
    )
    unigram.trainer_spec.model_type = unigram.trainer_spec.UNIGRAM
    (tmp_path / "unigram.model").write_bytes(unigram.SerializeToString())
    with pytest.raises(ValueError, match="BPE type"):
        encode_pieces(documents(spark, []), str(tmp_path / "unigram.model"))
