"""Test that operators tolerate invalid UTF-8, which occurs in web crawl data."""

import pyarrow as pa
import pytest

from cohortfuse.llm.mixing import mix_sources
from cohortfuse.llm.near_duplicates import near_duplicates
from cohortfuse.llm.pieces import encode_and_decode
from cohortfuse.llm.quality import fit_quality, score_quality
from cohortfuse.llm.token_counts import count_tokens
from cohortfuse.llm.token_files import read_token_files, write_token_files
from cohortfuse.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.made_up import table

REPAIRED_TEXT = "caf\ufffd au lait"


@pytest.fixture
def broken(spark):
    """Return synthetic documents made invalid as UTF-8 by one Latin-1 encoded character."""
    rows = [
        (doc_id, "café au lait".encode("latin-1"), doc_id % 2) for doc_id in range(4)
    ]
    raw_df = table(spark, rows, doc_id=pa.int64(), text=pa.binary(), grade=pa.int64())
    return raw_df.selectExpr(
        "doc_id", "string(text) AS text", "'one' AS source", "grade"
    )


def test_invalid_utf8_is_tokenized_with_replacement_character(
    spark, broken, word_file, word_library, piece_file, tmp_path
):
    expected_ids = word_library.encode(REPAIRED_TEXT, add_special_tokens=False).ids
    counts_df = count_tokens(encode_and_decode(broken, piece_file), word_file)
    assert counts_df.select("decoded", "n_bytes", "n_tokens").distinct().collect() == [
        (REPAIRED_TEXT, 12, len(expected_ids))
    ]
    write_token_files(broken, str(tmp_path), word_file, end_id=1)
    assert read_token_files(spark, str(tmp_path)).first().ids == [*expected_ids, 1]


def test_scoring_deduplication_and_mixing_handle_invalid_utf8(broken):
    scored_df = score_quality(broken, fit_quality(broken, broken, "grade"))
    scored_df = score_toxicity(scored_df, fit_toxicity(broken, broken, "grade"))
    assert tuple(
        scored_df.select("expected_grade", "expected_severity").first()
    ) == pytest.approx((0.5, 0.5))
    assert near_duplicates(broken).select(
        "n_shingles", "component_id"
    ).distinct().collect() == [(1, 0)]
    assert mix_sources(broken, [1]).documents.select(
        "size", "taken"
    ).distinct().collect() == [(3, 3)]
