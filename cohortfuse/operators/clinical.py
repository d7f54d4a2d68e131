"""Cleaning and one-hot encoding of the clinical extract, whose columns are all read as strings."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cohortfuse.functions.names import (
    truncate_and_lower,
    header_name,
    is_too_long,
    raw_indicator_name,
    without_removed,
)
from cohortfuse.functions.sql import (
    array_of,
    literal,
    literals,
    aliased_columns,
    quoted,
)
from cohortfuse.functions.values import integer, is_missing, missing_to_null, number
from cohortfuse.operators.basics import create_local_dataframe
from cohortfuse.operators.skew import broadcast_or_salted_join, with_row_number
from cohortfuse.schemas import (
    CATEGORY_HEADERS,
    CLINICAL_HEADERS,
    LABEL_COLUMN,
    NUMERIC_HEADERS,
)

STUDY_PREFIX = "R01-"

_PREFIXES = f"array({literals(map(without_removed, CATEGORY_HEADERS.values()))})"

_COHORT_STATUS = f"""CASE
    WHEN {is_missing("case_id")} THEN 'no_id'
    WHEN contains(case_id, 'AMC') THEN 'other_cohort'
    WHEN weight_lbs = 'Not Collected' THEN 'weight_not_collected'
    WHEN pack_years = 'Not Collected' THEN 'pack_years_not_collected'
    ELSE 'kept' END"""

_OUTCOME = f"""CASE
    WHEN survival_status = 'Dead' THEN 'dead'
    WHEN survival_status = 'Alive' THEN 'alive'
    WHEN {is_missing("survival_status")} THEN 'missing'
    ELSE 'other' END"""


def cast_extract(cases: DataFrame) -> DataFrame:
    """Convert missing values to null and cast the purely numeric columns to double.

    Weight and pack years remain strings because the cohort filter checks them for "Not Collected".
    """
    numeric_columns = ("age_years", "days_to_death", "days_ct_to_surgery")
    return cases.selectExpr(
        "row_id",
        *(
            f"{number(name) if name in numeric_columns else missing_to_null(name)} AS {name}"
            for name in CLINICAL_HEADERS
        ),
    )


def filter_missing_ids(cases: DataFrame) -> DataFrame:
    return cases.filter(is_missing("case_id"))


def filter_study_cohort(cases: DataFrame) -> DataFrame:
    """Return the rows that have a case ID and do not belong to the AMC cohort."""
    return cases.filter(f"{_COHORT_STATUS} NOT IN ('no_id', 'other_cohort')")


def filter_eligible_cases(cases: DataFrame, require_prefix: bool = False) -> DataFrame:
    """Return study cohort rows with usable weight and pack years, optionally requiring the study ID prefix."""
    eligible_cases = cases.filter(f"{_COHORT_STATUS} = 'kept'")
    return (
        eligible_cases.filter(col("case_id").startswith(STUDY_PREFIX))
        if require_prefix
        else eligible_cases
    )


def flag_usable_ids(cases: DataFrame) -> DataFrame:
    """Return one row per case ID, flagged ``usable`` if any of its rows is eligible."""
    return cases.groupBy("case_id").agg(
        expr(f"bool_or({_COHORT_STATUS} = 'kept') AS usable")
    )


def audit_cohort(cases: DataFrame) -> DataFrame:
    """Report each row's eligibility or exclusion reason, the number of rows sharing its ID, and its outcome."""
    duplicate_ids = (
        cases.filter(f"NOT {is_missing('case_id')}")
        .groupBy("case_id")
        .count()
        .filter("count > 1")
    )
    return broadcast_or_salted_join(
        cases, duplicate_ids, "case_id", spread_by="row_id", how="left"
    ).selectExpr(
        "row_id",
        "case_id",
        f"{_COHORT_STATUS} AS verdict",
        f"coalesce(startswith(case_id, '{STUDY_PREFIX}'), false) AS has_study_prefix",
        f"IF({is_missing('case_id')}, 0, coalesce(count, 1)) AS n_same_id",
        f"{_OUTCOME} AS outcome",
    )


def infer_types(cases: DataFrame) -> DataFrame:
    """Return each column's feature name and the narrowest feature type that fits all its values."""
    kinds = ("missing", "integer", "fractional", "text")
    kind_counts = (
        cases.selectExpr(f"posexplode({array_of(CLINICAL_HEADERS)}) AS (place, value)")
        .selectExpr(
            "place",
            f"""CASE WHEN {is_missing("value")} THEN 'missing'
                WHEN {integer("value")} IS NOT NULL THEN 'integer'
                WHEN {number("value")} IS NOT NULL THEN 'fractional'
                ELSE 'text' END AS kind""",
        )
        .groupBy("place")
        .agg(
            *aliased_columns(
                {kind: f"count_if(kind = '{kind}')" for kind in kinds}, prefix="n_"
            )
        )
    )
    column_metadata = create_local_dataframe(
        cases.sparkSession,
        [
            (index, name, header_name(header))
            for index, (name, header) in enumerate(CLINICAL_HEADERS.items())
        ],
        "place int, source_column string, feature_name string",
    )
    return column_metadata.join(kind_counts, "place", "left").selectExpr(
        "source_column",
        "feature_name",
        """CASE WHEN n_text > 0 THEN 'String' WHEN n_fractional + n_missing > 0 THEN 'Fractional'
            ELSE 'Integral' END AS feature_type""",
        *(f"coalesce(n_{kind}, 0) AS n_{kind}" for kind in kinds),
    )


def category_counts(cases: DataFrame) -> DataFrame:
    """Return the row count and indicator name for each value of each categorical column."""
    return (
        cases.selectExpr(
            f"posexplode({array_of(CATEGORY_HEADERS)}) AS (place, category)"
        )
        .filter(f"NOT {is_missing('category')}")
        .groupBy("place", "category")
        .count()
        .selectExpr(
            "*", f"{raw_indicator_name(f'{_PREFIXES}[place]', 'category')} AS uncut"
        )
        .selectExpr(
            f"array({literals(CATEGORY_HEADERS)})[place] AS source_column",
            "category",
            f"{truncate_and_lower('uncut')} AS feature_name",
            "count AS n_rows",
            f"{is_too_long('uncut')} AS was_cut",
        )
    )


def flag_name_collisions(categories: DataFrame) -> DataFrame:
    """Add a ``clash`` flag for category values whose indicator names collide after normalisation."""
    collisions = (
        categories.groupBy("feature_name")
        .agg(expr("count(*) > 1 AS clash"))
        .filter("clash")
    )
    flagged = broadcast_or_salted_join(
        categories, collisions, "feature_name", spread_by="category", how="left"
    )
    return flagged.selectExpr(*categories.columns, "clash IS NOT NULL AS clash")


def fit_vocabulary(cases: DataFrame) -> DataFrame:
    """Build the study cohort's one-hot vocabulary, indexed within each column in code point order."""
    numbered = with_row_number(
        category_counts(filter_study_cohort(cases)),
        ["source_column"],
        ["category"],
        "place",
    )
    return flag_name_collisions(numbered).selectExpr(
        "source_column",
        "category",
        "int(place - 1) AS position",
        "feature_name",
        "n_rows",
        "was_cut",
        "clash",
    )


def indicator_names(categories: DataFrame) -> list[str]:
    """Return a vocabulary's distinct indicator names, ordered by source column and then by value."""
    sort_key_expr = f"min(struct(array_position(array({literals(CATEGORY_HEADERS)}), source_column), category))"
    names = categories.groupBy("feature_name").agg(
        expr(f"{sort_key_expr} AS first_use")
    )
    return [
        row.feature_name
        for row in sorted(names.collect(), key=lambda row: row.first_use)
    ]


def filter_indicator_names(names: Iterable[str]) -> list[str]:
    """Return the feature names that are one-hot indicators of a categorical column."""
    prefixes = tuple(f"{header_name(header)}_" for header in CATEGORY_HEADERS.values())
    return [name for name in names if name.startswith(prefixes)]


def with_active_indicators(cases: DataFrame) -> DataFrame:
    """Add ``switched_on``, an array of the indicator names for the row's category values."""
    raw_names_expr = f"""array_compact(zip_with({_PREFIXES}, {array_of(CATEGORY_HEADERS)},
        (prefix, category) -> {raw_indicator_name("prefix", missing_to_null("category"))}))"""
    return cases.selectExpr(
        "*",
        f"transform({raw_names_expr}, name -> {truncate_and_lower('name')}) AS switched_on",
    )


def _indicator_columns(indicators: Sequence[str]) -> list[str]:
    return [
        f"bigint(array_contains(switched_on, {literal(name)})) AS {quoted(name)}"
        for name in indicators
    ]


def encode_categories(cases: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """One-hot encode each row with the given indicators and count its out-of-vocabulary values."""
    return with_active_indicators(cases).selectExpr(
        "row_id",
        "case_id",
        *_indicator_columns(indicators),
        f"size(filter(switched_on, name -> name NOT IN ({literals(indicators)}))) AS n_unseen",
    )


def unseen_categories(categories: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """Return the rows of ``category_counts`` that have no matching indicator."""
    return categories.filter(
        f"NOT array_contains(array({literals(indicators)})::array<string>, feature_name)"
    )


def clinical_records(
    cases: DataFrame, indicators: Sequence[str], missing_outcome: str | None = "0"
) -> DataFrame:
    """Rows as records of the clinical feature group, with gaps in the numbers filled with 0.

    An unrecorded outcome counts as alive unless ``missing_outcome`` is None, which leaves the case unlabelled.
    """
    default_label = "NULL" if missing_outcome is None else literal(missing_outcome)
    return with_active_indicators(cases).selectExpr(
        "case_id",
        *_indicator_columns(indicators),
        *(
            f"coalesce({number(name)}, 0D) AS {header_name(header)}"
            for name, header in NUMERIC_HEADERS.items()
        ),
        f"""CASE {_OUTCOME} WHEN 'dead' THEN '1' WHEN 'alive' THEN '0' WHEN 'missing' THEN {default_label}
            ELSE survival_status END AS {LABEL_COLUMN}""",
        "'extract' AS origin",
        "row_id AS origin_no",
    )
