"""Tests for value parsing, feature naming and SQL quoting."""

import math
from datetime import date

import pytest

from cohortfuse.functions.metrics import prediction
from cohortfuse.functions.names import header_name, deduplicate_column_names
from cohortfuse.functions.sql import literal, quoted
from cohortfuse.functions.times import utc_day_of_epoch
from cohortfuse.functions.values import (
    MISSING_TOKENS,
    finite_or_null,
    integer,
    is_missing,
    number,
    to_numeric,
)
from cohortfuse.operators.basics import create_local_dataframe
from cohortfuse.operators.records import infer_group_schema
from cohortfuse.schemas import (
    CLINICAL_INDICATORS,
    GROUP_SCHEMAS,
    LEAKAGE_COLUMNS,
    RADIOMIC_FEATURES,
)
from cohortfuse.sources.tables import read_stores
from tests.odd_tables import CATEGORIES, NON_NUMERIC_STRINGS, NUMERIC_STRINGS


@pytest.fixture
def apply(spark):
    def evaluate(expression: str, values: list, data_type: str = "string") -> list:
        return [
            row[0]
            for row in create_local_dataframe(spark, {"v": values}, f"v {data_type}")
            .selectExpr(expression)
            .collect()
        ]

    return evaluate


def test_number_parses_only_plain_finite_numeric_strings(apply):
    assert apply(number("v"), NUMERIC_STRINGS) == [
        float(text) for text in NUMERIC_STRINGS
    ]
    assert set(
        apply(
            number("v"),
            [*NON_NUMERIC_STRINGS, *MISSING_TOKENS, None, "9" * 100_000 + "x"],
        )
    ) == {None}


def test_integer_rejects_float_notation_and_int64_overflow(apply):
    texts = [" +7 ", "-9223372036854775808", "9223372036854775808", "1.", "1e2"]
    assert apply(integer("v"), texts) == [7, -(2**63), None, None, None]


def test_missing_tokens_match_exactly(apply):
    assert all(apply(is_missing("v"), [None, *MISSING_TOKENS]))
    assert apply(is_missing("v"), ["na", " NA", " ", "none"]) == [False] * 4


def test_finite_or_null_preserves_finite_doubles_exactly(apply):
    finite = [0.0, -1.5, 5e-324, 1.7976931348623157e308]
    assert (
        apply(
            finite_or_null("v"),
            [*finite, math.nan, math.inf, -math.inf, None],
            "double",
        )
        == finite + [None] * 4
    )


def test_to_numeric_casts_booleans_to_zero_and_one(apply):
    assert apply(to_numeric("v", "boolean"), [True, False, None], "boolean") == [
        1,
        0,
        None,
    ]


def test_probability_at_threshold_predicts_zero(apply):
    assert apply(prediction("v"), [0.5, math.nextafter(0.5, 1)], "double") == [0, 1]


def test_epoch_seconds_convert_to_utc_dates(apply):
    seconds = [math.nextafter(1704067200, 0), 1704067200.0, -0.5]
    assert apply(utc_day_of_epoch("v"), seconds, "double") == [
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(1969, 12, 31),
    ]


def test_strings_round_trip_as_sql_literals_and_identifiers(spark):
    texts = [*CATEGORIES[2:], "${spark.app.name}", "$${a}"]
    df = spark.range(1).selectExpr(
        *(f"{literal(text)} AS {quoted(text)}" for text in texts)
    )
    assert df.columns == texts
    assert list(df.selectExpr(*map(quoted, texts)).first()) == texts


def test_headers_are_normalized_to_feature_names():
    headers = [
        "Case ID",
        "Histology ",
        "Tumor Location (choice=L Lingula)",
        "A" * 63 + " ",
        "A" * 64,
    ]
    names = ["case_id", "histology", "tumorlocationchoicellingula", "a" * 63, "a" * 60]
    assert list(map(header_name, headers)) == names


def test_duplicate_column_names_get_numeric_suffixes():
    assert deduplicate_column_names(["id", "a", "id", "id"]) == [
        "id",
        "a",
        "id.1",
        "id.2",
    ]


def test_declared_group_schemas_match_stored_tables(spark, tiny_tables):
    for group, store in read_stores(spark, tiny_tables).items():
        assert list(infer_group_schema(store).values.items()) == list(
            GROUP_SCHEMAS[group].values.items()
        )
    assert (len(CLINICAL_INDICATORS), len(LEAKAGE_COLUMNS), len(RADIOMIC_FEATURES)) == (
        80,
        25,
        107,
    )
    assert set(LEAKAGE_COLUMNS) < set(GROUP_SCHEMAS["clinical"].values)
