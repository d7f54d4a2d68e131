"""Joins and summary reports for the three selectable datasets built from the stored feature groups.

The joins include every stored version of a record, so rows fan out. The reports never materialise the
joins: they count each store's rows per ID and multiply the counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from cohortfuse.functions.sql import array_of, aliased_columns, quoted
from cohortfuse.functions.values import is_missing, missing_to_null, to_numeric
from cohortfuse.operators.basics import drop_columns, union_all
from cohortfuse.operators.records import (
    Stores,
    populated_count_expr,
    current_records,
    record_id,
    version_order_expr,
)
from cohortfuse.operators.skew import skewed_left_join, with_stable_row_id
from cohortfuse.schemas import (
    METADATA_COLUMNS,
    LABEL_COLUMN,
    LEAKAGE_COLUMNS,
    MODALITIES,
    ORIGIN_COLUMNS,
    PROVENANCE_COLUMNS,
)

# Modalities of each data type, in join order. The first modality determines which cases are included.
DATA_TYPES = {
    "genomic": ("genomic",),
    "genomic-clinical": ("clinical", "genomic"),
    "genomic-clinical-imaging": ("genomic", "clinical", "imaging"),
}
ALL_MODALITIES = "genomic-clinical-imaging"


def modalities_of(data_type: str) -> tuple[str, ...]:
    if data_type not in DATA_TYPES:
        raise KeyError(
            f"Unknown data type {data_type!r}; choose one of {list(DATA_TYPES)}"
        )
    return DATA_TYPES[data_type]


def column_roles(store: DataFrame) -> dict[str, str]:
    """Map each column of a store to its modelling role."""
    known_roles = {
        record_id(store): "id",
        LABEL_COLUMN: "label",
        **dict.fromkeys(METADATA_COLUMNS + ORIGIN_COLUMNS, "bookkeeping"),
        **dict.fromkeys(PROVENANCE_COLUMNS, "provenance"),
        **dict.fromkeys(LEAKAGE_COLUMNS, "leakage"),
    }
    return {
        name: known_roles.get(
            name, "diagnostics" if "diagnostics" in name else "feature"
        )
        for name in store.columns
    }


def _analysis_view(stores: Stores, modality: str) -> DataFrame:
    """Project a store to ``case_id``, its features cast to numeric types, and the label."""
    store = stores[modality]
    columns_to_drop = METADATA_COLUMNS + (
        PROVENANCE_COLUMNS if modality == "imaging" else ()
    )
    store = drop_columns(store, columns_to_drop, f"The {modality} feature group")
    types = dict(store.dtypes)
    return store.selectExpr(
        f"{record_id(store)} AS case_id",
        *(
            f"{missing_to_null(name) if role == 'label' else to_numeric(quoted(name), types[name])} AS {quoted(name)}"
            for name, role in column_roles(store).items()
            if role in ("feature", "leakage", "label")
        ),
    )


def select_dataset(
    stores: Stores, data_type: str, current_only: bool = False
) -> DataFrame:
    """Join the modalities of a data type, excluding metadata, diagnostics and file name columns.

    Imaging is joined through the clinical record, so a case without one has no imaging features either.
    """
    modalities = modalities_of(data_type)
    if current_only:
        stores = {
            modality: current_records(stores[modality]) for modality in modalities
        }
    views = {modality: _analysis_view(stores, modality) for modality in modalities}
    if data_type == "genomic":
        return views["genomic"]
    if data_type == "genomic-clinical":
        return skewed_left_join(views["clinical"], views["genomic"], "case_id")
    clinical = with_stable_row_id(views["clinical"], "_clinical_row").selectExpr(
        "case_id AS clinical_case_id", "*"
    )
    genomic_clinical = skewed_left_join(
        with_stable_row_id(views["genomic"], "_genomic_row"), clinical, "case_id"
    )
    row_id_columns = "_genomic_row, _clinical_row"
    joined = skewed_left_join(
        genomic_clinical,
        views["imaging"],
        "case_id",
        "clinical_case_id IS NOT NULL",
        spread_by=row_id_columns,
    )
    return joined.selectExpr(
        "case_id",
        "clinical_case_id",
        f"* EXCEPT (case_id, clinical_case_id, {row_id_columns})",
    )


def _joinable_row_count(modality: str) -> str:
    """Return a SQL expression for the number of joinable rows per ID in a store."""
    return (
        "IF(clinical_rows > 0, imaging_rows, 0)"
        if modality == "imaging"
        else f"{modality}_rows"
    )


def _joined_row_count(data_type: str, without: str | None = None) -> str:
    """Return a SQL expression for a dataset's row count per ID, optionally omitting one modality's factor."""
    first, *others = modalities_of(data_type)
    factors = {first: _joinable_row_count(first)} | {
        other: f"greatest({_joinable_row_count(other)}, 1)" for other in others
    }
    return (
        " * ".join(
            factor for modality, factor in factors.items() if modality != without
        )
        or "1"
    )


def _aggregate_by_case(
    tables: dict[str, DataFrame], aggregates: dict[str, str]
) -> DataFrame:
    """Aggregate by ``case_id`` in a single shuffle, with a ``<modality>_<name>`` column for each aggregate."""
    unioned = union_all(
        table.withColumn("modality", lit(modality))
        for modality, table in tables.items()
    )
    modality_aggs = {
        f"{modality}_{name}": f"{aggregate} FILTER (WHERE modality = '{modality}')"
        for modality in tables
        for name, aggregate in ({"rows": "count(*)"} | aggregates).items()
    }
    return unioned.groupBy("case_id").agg(*aliased_columns(modality_aggs))


def modality_coverage(stores: Stores) -> DataFrame:
    """Count cases and their three-way join rows, grouped by which modalities have a current record."""
    versions = {
        modality: store.selectExpr(
            f"{record_id(store)} AS case_id",
            "is_deleted",
            f"{version_order_expr(store)} AS version",
        )
        for modality, store in stores.items()
    }
    cases = _aggregate_by_case(
        versions, {"deleted": "max_by(is_deleted, version)"}
    ).selectExpr(
        *(
            f"coalesce(NOT {modality}_deleted, false) AS has_{modality}"
            for modality in MODALITIES
        ),
        f"{_joined_row_count(ALL_MODALITIES)} AS joined",
    )
    coverage_aggs = {
        "n_cases": "count(*)",
        "n_joined_rows": "sum(joined)",
        "max_joined_rows": "max(joined)",
        "n_multiplied": "count_if(joined > 1)",
    }
    return cases.groupBy(*(f"has_{modality}" for modality in MODALITIES)).agg(
        *aliased_columns(coverage_aggs)
    )


def dataset_shapes(stores: Stores) -> DataFrame:
    """Count the rows, cases, columns and null cells of each dataset."""
    views = {modality: _analysis_view(stores, modality) for modality in MODALITIES}
    column_counts = {
        modality: len(view.columns) - 1 for modality, view in views.items()
    }
    null_counts = {
        modality: view.selectExpr(
            "case_id",
            f"{column_counts[modality]} - ({populated_count_expr(view, view.columns[1:])}) AS nulls",
        )
        for modality, view in views.items()
    }

    def build_shape_expr(data_type: str) -> str:
        modalities = modalities_of(data_type)
        is_in_dataset = f"{modalities[0]}_rows > 0"
        null_cells_expr = " + ".join(
            f"IF({_joinable_row_count(modality)} > 0, {modality}_nulls, {column_counts[modality]}) * {_joined_row_count(data_type, without=modality)}"
            for modality in modalities
        )
        return f"""struct(
            '{data_type}' AS data_type,
            coalesce(sum({_joined_row_count(data_type)}), 0) AS n_rows,
            count_if({is_in_dataset}) AS n_cases,
            {sum(len(stores[modality].columns) for modality in modalities)} AS n_columns_joined,
            {sum(column_counts[modality] for modality in modalities)} AS n_columns,
            coalesce(sum(IF({is_in_dataset}, {null_cells_expr}, 0)), 0) AS n_null_cells,
            {any(LABEL_COLUMN in views[modality].columns for modality in modalities)} AS has_label)"""

    shapes = _aggregate_by_case(null_counts, {"nulls": "sum(nulls)"}).selectExpr(
        f"{array_of(map(build_shape_expr, DATA_TYPES))} AS shapes"
    )
    return shapes.selectExpr("inline(shapes)")


def class_counts(stores: Stores) -> DataFrame:
    """Rank the three-way join's outcome classes by descending size. Unexpected labels count as separate classes."""
    case_ids = {
        modality: stores[modality].selectExpr(
            f"{record_id(stores[modality])} AS case_id"
        )
        for modality in ("genomic", "imaging")
    }
    labels = (
        stores["clinical"]
        .filter(f"NOT {is_missing(LABEL_COLUMN)}")
        .groupBy("case_id", LABEL_COLUMN)
        .agg(expr("count(*) AS clinical_rows"))
    )
    classes = (
        labels.join(
            _aggregate_by_case(case_ids, {}).filter("genomic_rows > 0"), "case_id"
        )
        .groupBy(LABEL_COLUMN)
        .agg(
            *aliased_columns(
                {
                    "n_rows": f"sum({_joined_row_count(ALL_MODALITIES)})",
                    "n_cases": "count(*)",
                }
            )
        )
    )
    return classes.selectExpr(
        "*",
        "n_rows / sum(n_rows) OVER () AS share",
        f"row_number() OVER (ORDER BY n_rows DESC, {LABEL_COLUMN}) AS position",
    )
