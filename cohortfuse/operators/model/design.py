"""Build the design matrix: one row per case, with the current features of all modalities in one array."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from cohortfuse.functions.names import deduplicate_column_names
from cohortfuse.functions.sql import array_of, literals, quoted
from cohortfuse.functions.values import finite_or_null, number
from cohortfuse.operators.basics import require_columns, create_local_dataframe
from cohortfuse.operators.datasets import ALL_MODALITIES, column_roles, modalities_of
from cohortfuse.operators.records import Stores, current_records, record_id
from cohortfuse.schemas import LABEL_COLUMN, MODALITIES

_LABEL = f"CASE CAST({LABEL_COLUMN} AS STRING) WHEN '0' THEN 0 WHEN '1' THEN 1 END"


@dataclass(frozen=True)
class FeatureSet:
    """A model's features in the order of the ``features`` array: genomic, then clinical, then imaging.

    ``data_type`` determines which feature groups are joined and which cases are included.
    """

    by_modality: dict[str, list[str]]
    data_type: str = ALL_MODALITIES

    @classmethod
    def of(
        cls,
        stores: Stores,
        keep_leakage: bool = False,
        leakage_prefixes: Sequence[str] = (),
        data_type: str = ALL_MODALITIES,
    ) -> "FeatureSet":
        """Build a feature set from a data type's stores. ``leakage_prefixes`` excludes additional columns by name."""
        roles = ("feature", "leakage") if keep_leakage else ("feature",)
        by_modality = {modality: [] for modality in MODALITIES}
        for modality in modalities_of(data_type):
            candidates = (
                name
                for name, role in column_roles(require_store(stores, modality)).items()
                if role in roles
            )
            by_modality[modality] = [
                name
                for name in candidates
                if not name.startswith(tuple(leakage_prefixes))
            ]
        return cls(by_modality, data_type)

    @property
    def names(self) -> list[str]:
        return [name for modality in MODALITIES for name in self.by_modality[modality]]

    @property
    def modalities(self) -> list[str]:
        return [modality for modality in MODALITIES for _ in self.by_modality[modality]]

    def only(self, modalities: Iterable[str]) -> "FeatureSet":
        """Restrict the features to the given modalities without changing which cases are included."""
        selected = {modality: self.by_modality[modality] for modality in modalities}
        return replace(
            self,
            by_modality={
                modality: selected.get(modality, []) for modality in MODALITIES
            },
        )

    def name_at(self, index_expr: str) -> str:
        """Return a SQL expression for the feature name at the given array index."""
        return f"array({literals(self.names)})[{index_expr}]"

    def modality_at(self, index_expr: str) -> str:
        return f"array({literals(self.modalities)})[{index_expr}]"

    def narrow(self, cases: DataFrame, subset: "FeatureSet") -> DataFrame:
        """Select ``subset`` from the ``features`` array of cases built with this feature set."""
        index_by_feature = {
            feature: index
            for index, feature in enumerate(zip(self.modalities, self.names))
        }
        indices = array_of(
            str(index_by_feature[feature])
            for feature in zip(subset.modalities, subset.names)
        )
        return cases.withColumn(
            "features", expr(f"transform({indices}, place -> features[place])")
        )


def require_store(stores: Stores, modality: str) -> DataFrame:
    if modality not in stores:
        raise ValueError(f"This job needs the {modality} feature group")
    return stores[modality]


def raw_vector(records: DataFrame, features: FeatureSet, modality: str) -> str:
    """Return a SQL expression selecting a modality's features by name as doubles, without imputing missing values."""
    names = features.by_modality[modality]
    require_columns(records, names, f"The {modality} feature group")
    types = dict(records.dtypes)
    values = (
        number(quoted(name)) if types[name] == "string" else f"double({quoted(name)})"
        for name in names
    )
    return f"{array_of(values)}::array<double> AS {modality}"


def _current_vectors(
    stores: Stores, features: FeatureSet, modality: str, *extra_exprs: str
) -> DataFrame:
    store = require_store(stores, modality)
    vectors = current_records(
        store, [raw_vector(store, features, modality), *extra_exprs]
    )
    # Catalyst estimates an array's size as one element, so it would broadcast this side even when far too large.
    return vectors.withColumnRenamed(record_id(store), "case_id").hint("merge")


def clinical_context(stores: Stores, features: FeatureSet) -> DataFrame:
    """Return the label, clinical vector and optional imaging vector for each case with a current clinical record."""
    modalities = modalities_of(features.data_type)
    if "clinical" in stores or "clinical" in modalities:
        label_expr = (
            _LABEL
            if LABEL_COLUMN in require_store(stores, "clinical").columns
            else "int(NULL)"
        )
        clinical = _current_vectors(
            stores, features, "clinical", f"{label_expr} AS label"
        )
    else:
        clinical = create_local_dataframe(
            stores["genomic"].sparkSession,
            [],
            "case_id string, clinical array<double>, label int",
        )
    if "imaging" not in modalities:
        return clinical.selectExpr("*", "CAST(NULL AS array<double>) AS imaging")
    return clinical.join(
        _current_vectors(stores, features, "imaging"), "case_id", "left"
    )


def assemble_features(
    genomic: DataFrame, context: DataFrame, features: FeatureSet, how: str = "left"
) -> DataFrame:
    """Join ``genomic`` vectors to their context on ``case_id`` to build ``features``, filling missing values with 0."""
    vectors = ", ".join(
        f"coalesce({modality}, array_repeat(0D, {len(features.by_modality[modality])}))"
        for modality in MODALITIES
    )
    return genomic.join(context.hint("merge"), "case_id", how).selectExpr(
        f"* EXCEPT ({', '.join(MODALITIES)})",
        "clinical IS NOT NULL AS has_clinical",
        "imaging IS NOT NULL AS has_imaging",
        f"transform(concat({vectors}), v -> coalesce({finite_or_null('v')}, 0D)) AS features",
    )


def get_current_cases(stores: Stores, features: FeatureSet) -> DataFrame:
    """Return all cases with a current record in the data type's first feature group (genomic or clinical).

    ``label`` is null unless the outcome is exactly "0" or "1".
    """
    how = "left" if modalities_of(features.data_type)[0] == "genomic" else "right"
    return assemble_features(
        _current_vectors(stores, features, "genomic"),
        clinical_context(stores, features),
        features,
        how,
    )


def add_missing_feature_columns(
    stores: Stores, features: FeatureSet
) -> dict[str, DataFrame]:
    """Return the stores with a null column added for each missing feature."""

    def add_null_columns(modality: str, store: DataFrame) -> DataFrame:
        missing_columns = sorted(
            set(features.by_modality[modality]) - set(store.columns)
        )
        return store.withColumns(
            dict.fromkeys(missing_columns, lit(None).cast("double"))
        )

    return {
        modality: add_null_columns(modality, store)
        for modality, store in stores.items()
    }


def filter_labelled(cases: DataFrame) -> DataFrame:
    return cases.filter("label IS NOT NULL")


def filter_unlabelled(cases: DataFrame) -> DataFrame:
    """Return the unlabelled cases with the reason each is excluded from training."""
    reason_expr = "IF(has_clinical, 'unusable_label', 'no_clinical_record')"
    return cases.filter("label IS NULL").selectExpr(
        "case_id", f"{reason_expr} AS reason"
    )


def get_case_labels(stores: Stores) -> DataFrame:
    """Return the labelled cases without reading their feature columns."""
    labels = current_records(stores["clinical"], [f"{_LABEL} AS label"])
    return filter_labelled(labels).join(
        current_records(stores["genomic"], []), "case_id"
    )


def build_column_inventory(
    stores: Stores, features: FeatureSet, cases: DataFrame
) -> DataFrame:
    """List every column of the three stores with its role, plus the index and non-zero case count for features."""
    columns = [
        (modality, name, role)
        for modality in MODALITIES
        for name, role in column_roles(stores[modality]).items()
    ]
    index_by_feature = {
        feature: index
        for index, feature in enumerate(zip(features.modalities, features.names))
    }
    unique_names = deduplicate_column_names(name for _, name, _ in columns)
    inventory = create_local_dataframe(
        cases.sparkSession,
        [
            (
                column_no,
                unique_names[column_no],
                modality,
                role,
                index_by_feature.get((modality, name)),
            )
            for column_no, (modality, name, role) in enumerate(columns)
        ],
        "column_no int, column_name string, modality string, role string, feature_no int",
    )
    nonzero_counts = (
        cases.selectExpr("posexplode(features) AS (feature_no, value)")
        .filter("value != 0")
        .groupBy("feature_no")
        .count()
    )
    return inventory.join(nonzero_counts, "feature_no", "left").selectExpr(
        *inventory.columns,
        "IF(feature_no IS NULL, NULL, coalesce(count, 0)) AS n_nonzero",
    )
