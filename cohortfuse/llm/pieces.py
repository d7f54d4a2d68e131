"""SentencePiece encoding and decoding for byte-pair encoding (BPE) vocabularies.

Both are map-side only. Texts are split at byte boundaries that no piece can span, each distinct segment is encoded
once by applying merges in score order, and workers cache the result. A sample of rows from every Arrow batch is
validated against the sentencepiece library, and any mismatch fails the job.
"""

import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from cohortfuse.llm.agenda import NO_SYMBOL, BpeMerger
from cohortfuse.llm.arrays import (
    as_bytes,
    as_lists,
    lengths_to_offsets,
    split_between_bytes,
    list_offsets,
)
from cohortfuse.llm.tasks import WorkerSingleton, column, apply_in_slices, text_column
from cohortfuse.llm.word_table import IdCache

CHECK_EVERY = 32
_SPACE_MARK = "▁"
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode_pieces(
    documents: DataFrame,
    model_file: str,
    text: str = "text",
    check_every: int = CHECK_EVERY,
) -> DataFrame:
    """Add ``ids``, the piece ids of each row's text, without BOS or EOS ids and without sampling.

    A null or empty text has no ids. Rows are encoded independently, so duplicates are preserved and other columns
    may hold anything. The first row of each batch and every ``check_every``-th after it are validated; 1 validates all.
    """
    codec = WorkerSingleton(
        documents.sparkSession, CheckedCodec, _read_model(model_file), check_every
    )
    ids = apply_in_slices(
        lambda texts: codec.get().encode(texts), "array<int>", text_column(text)
    )
    return documents.withColumn("ids", ids)


def decode_pieces(
    df: DataFrame, model_file: str, ids: str = "ids", check_every: int = CHECK_EVERY
) -> DataFrame:
    """Add ``decoded``, the text decoded from each row's ids.

    A null or empty list decodes to an empty string. Null and out-of-vocabulary ids are treated as the unknown
    piece, control ids produce no output, and each byte that is not part of a valid UTF-8 character becomes U+FFFD.
    """
    codec = WorkerSingleton(
        df.sparkSession, CheckedCodec, _read_model(model_file), check_every
    )
    return df.withColumn(
        "decoded",
        apply_in_slices(
            lambda id_lists: codec.get().decode(id_lists), "string", column(ids)
        ),
    )


def encode_and_decode(
    documents: DataFrame,
    model_file: str,
    text: str = "text",
    check_every: int = CHECK_EVERY,
) -> DataFrame:
    """Equivalent to ``encode_pieces`` followed by ``decode_pieces``, with one Python worker per task instead of two."""
    codec = WorkerSingleton(
        documents.sparkSession, CheckedCodec, _read_model(model_file), check_every
    )

    def round_trip(texts: pa.Array) -> pa.Array:
        id_lists = codec.get().encode(texts)
        return pa.StructArray.from_arrays(
            [id_lists, codec.get().decode(id_lists)], ["ids", "decoded"]
        )

    result = apply_in_slices(
        round_trip, "struct<ids: array<int>, decoded: string>", text_column(text)
    )
    return documents.withColumns({"ids": result["ids"], "decoded": result["decoded"]})


class CheckedCodec:
    """Encodes and decodes batches, validating every ``check_every``-th row of each against sentencepiece."""

    def __init__(self, model_bytes: bytes, check_every: int):
        self._model = PieceModel(model_bytes)
        self._cache = IdCache(self._model.cut, self._model.encode)
        self._library = SentencePieceProcessor(model_proto=model_bytes)
        self._check_every = check_every

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._checked(self._cache.ids, self._library.encode, texts.fill_null(""))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        return self._checked(
            self._model.decode, self._library.decode, self._model.known(id_lists)
        )

    def _checked(
        self, batch_fn: Callable, reference_fn: Callable, rows: pa.Array
    ) -> pa.Array:
        results = batch_fn(rows)
        for i in range(0, len(rows), self._check_every):
            if not results[i].equals(
                pa.scalar(reference_fn(rows[i].as_py()), results.type)
            ):
                raise RuntimeError(
                    f"The sentencepiece library gives another result for {rows[i].as_py()[:80]!r}"
                )
        return results


class PieceModel:
    """A vocabulary stored as lookup arrays. The model's whitespace marker is represented as a plain space."""

    def __init__(self, model_bytes: bytes):
        model = _parse_model(model_bytes)
        self._adds_space = model.normalizer_spec.add_dummy_prefix
        self._size = len(model.pieces)
        self._byte_ids = np.zeros(256, np.int32)
        self._is_control = np.array(
            [piece.type == piece.CONTROL for piece in model.pieces]
        )
        piece_ids, piece_bytes = {}, [b""] * self._size
        for piece_id, piece in enumerate(model.pieces):
            if piece.type == piece.NORMAL:
                piece_text = piece.piece.replace(_SPACE_MARK, " ")
                piece_ids[piece_text], piece_bytes[piece_id] = (
                    piece_id,
                    piece_text.encode(),
                )
            elif piece.type == piece.BYTE:
                piece_bytes[piece_id] = bytes.fromhex(piece.piece[3:5])
                self._byte_ids[piece_bytes[piece_id][0]] = piece_id
            elif piece.type == piece.UNKNOWN:
                self._unknown_id, piece_bytes[piece_id] = (
                    piece_id,
                    model.trainer_spec.unk_surface.encode(),
                )

        self._agenda = BpeMerger(piece_ids, [piece.score for piece in model.pieces])
        # Out-of-vocabulary characters get symbols above all piece ids.
        self._symbols = np.arange(0x110000, dtype=np.int32) + self._size
        self._cuts = np.ones((256, 256), bool)
        self._cuts[:, 0x80:0xC0] = False
        leading_piece_bytes = piece_bytes.copy()
        for piece_text, piece_id in piece_ids.items():
            self._cuts[
                list(piece_bytes[piece_id][:-1]), list(piece_bytes[piece_id][1:])
            ] = False
            leading_piece_bytes[piece_id] = piece_bytes[piece_id].removeprefix(
                b" " * self._adds_space
            )
            if len(piece_text) == 1:
                self._symbols[ord(piece_text)] = piece_id
        # The second half holds each piece as decoded at the start of a text, without the dummy prefix.
        self._spellings = pa.array(piece_bytes + leading_piece_bytes, pa.binary())

    def cut(self, texts: pa.Array) -> pa.ListArray:
        """Normalise each text and split it into segments at boundaries that no BPE merge can cross."""
        texts = pc.replace_substring(
            texts.cast(pa.string()).fill_null(""), _SPACE_MARK, " "
        )
        if self._adds_space:
            texts = pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
            )
        return split_between_bytes(texts, self._cuts)

    def encode(self, segments: pa.Array) -> pa.ListArray:
        """Return the ids of each segment, using byte fallback for out-of-vocabulary characters."""
        code_points = np.frombuffer(
            as_bytes(segments)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        offsets = lengths_to_offsets(pc.utf8_length(segments).to_numpy())
        symbols = self._agenda.merge(self._symbols[code_points], offsets)
        is_oov = symbols >= self._size
        counts = (symbols != NO_SYMBOL).astype(np.int64)
        counts[is_oov] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[is_oov], side="right"
        )
        fallback_bytes = np.frombuffer(
            code_points[is_oov].tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids = np.repeat(symbols, counts).astype(np.int32)
        ids[ids >= self._size] = self._byte_ids[fallback_bytes]
        return as_lists(ids, lengths_to_offsets(counts)[offsets])

    def known(self, id_lists: pa.ListArray) -> pa.ListArray:
        """Replace null and out-of-vocabulary ids with the id of the unknown piece."""
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        return as_lists(
            np.where((ids >= 0) & (ids < self._size), ids, self._unknown_id),
            list_offsets(id_lists),
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids, offsets = id_lists.flatten().to_numpy().astype(np.int32), list_offsets(
            id_lists
        )
        is_control = self._is_control.take(ids)
        if is_control.any():
            # A control id inside a multi-byte UTF-8 sequence invalidates that sequence.
            after_control = np.flatnonzero(is_control[:-1]) + 1
            ids[
                after_control[np.isin(ids[after_control], self._byte_ids[0x80:0xC0])]
            ] = self._byte_ids[0xFF]
            ids, offsets = ids[~is_control], lengths_to_offsets(~is_control)[offsets]
        ids[offsets[:-1][np.diff(offsets) > 0]] += self._size
        data, byte_offsets = as_bytes(self._spellings.take(ids))
        return pa.array(
            [
                _as_text(part.tobytes())
                for part in np.split(data, byte_offsets[offsets[1:-1]])
            ],
            pa.string(),
        )


def _as_text(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("\ufffd", data.decode(errors="surrogateescape"))


def _parse_model(model_bytes: bytes):
    model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
    trainer = model.trainer_spec
    normaliser = model.normalizer_spec
    requirements = {
        "the BPE type": trainer.model_type == trainer.BPE,
        "byte fallback": trainer.byte_fallback,
        "space marks before words": normaliser.escape_whitespaces
        and not trainer.treat_whitespace_as_suffix,
        "no normalisation": not (
            normaliser.precompiled_charsmap or normaliser.remove_extra_whitespaces
        ),
        "no user-defined or unused pieces": all(
            p.type not in (p.USER_DEFINED, p.UNUSED) for p in model.pieces
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"The SentencePiece model must have {' and '.join(unmet)}.")
    return model


def _read_model(model_file: str) -> bytes:
    """Return the serialised model. Unsupported models are rejected here, before any task starts."""
    return _parse_model(Path(model_file).read_bytes()).SerializeToString()
