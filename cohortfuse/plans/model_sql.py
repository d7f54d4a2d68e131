"""DuckDB equivalents of the design matrix and feature statistics queries."""

from cohortfuse.plans.common_sql import (
    current,
    finite,
    number,
    union_over_groups,
    quote_literals,
)
from cohortfuse.schemas import (
    GROUP_SCHEMAS,
    LEAKAGE_COLUMNS,
    MODALITIES,
    PANEL_GENES,
    RADIOMIC_FEATURES,
)

_CLINICAL = [
    name
    for name in GROUP_SCHEMAS["clinical"].values
    if name not in (*LEAKAGE_COLUMNS, "survivalstatus")
]
_FEATURES = [*PANEL_GENES, *_CLINICAL, *RADIOMIC_FEATURES]
_VALUES = ", ".join(
    f"coalesce({number(name) if name in ('weightlbs', 'packyears') else finite(name + '::DOUBLE')}, 0)"
    for name in _FEATURES
)
_FEATURES_BY_MODALITY = f"""{", ".join(f"features[{index}] AS {gene}" for index, gene in enumerate(PANEL_GENES, start=1))},
    features[22:81] AS clinical_features, features[82:188] AS imaging_features"""

_CASES = f"""
WITH cases AS MATERIALIZED (
    SELECT g.case_id, CASE WHEN survivalstatus IN ('0', '1') THEN survivalstatus::INT END AS label,
        [{_VALUES}] AS features
    FROM {current("genomic")} g LEFT JOIN {current("clinical")} c ON c.case_id = g.case_id
    LEFT JOIN {current("imaging")} i ON i.subject = c.case_id),
names AS (
    SELECT *, CASE WHEN place < 21 THEN 'genomic' WHEN place < 81 THEN 'clinical' ELSE 'imaging' END AS modality
    FROM (SELECT unnest(range(188)) AS place, unnest([{quote_literals(_FEATURES)}]) AS feature)),
cells AS (SELECT case_id, label, unnest(range(188)) AS place, unnest(features) AS v FROM cases),
fitted AS (SELECT * FROM cells WHERE label IS NOT NULL),
moments AS (
    SELECT place, count(*) AS n, avg(v) AS mean, CASE WHEN min(v) = max(v) THEN 0 ELSE stddev_pop(v) END AS std,
        CASE WHEN std = 0 THEN 1 ELSE std END AS divisor, count(*) FILTER (v != 0) AS n_nonzero
    FROM fitted GROUP BY 1)"""

TRAINING_MATRIX = f"{_CASES} SELECT case_id, label, {_FEATURES_BY_MODALITY} FROM cases WHERE label IS NOT NULL"

SCALER_STATISTICS = f"{_CASES} SELECT feature, modality, n, mean, std, divisor FROM moments JOIN names USING (place)"

SCALED_FEATURES = f"""{_CASES}
SELECT case_id, label IS NOT NULL AS fitted, {_FEATURES_BY_MODALITY}
FROM (SELECT case_id, label, list((v - mean) / divisor ORDER BY place) AS features
    FROM cells JOIN moments USING (place) GROUP BY 1, 2)"""

FEATURE_CORRELATIONS = f"""{_CASES},
pairs AS (
    SELECT a.place AS place_a, b.place AS place_b,
        CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS correlation
    FROM fitted a JOIN fitted b USING (case_id) GROUP BY 1, 2)
SELECT a.feature AS feature_a, b.feature AS feature_b, a.modality AS modality_a, b.modality AS modality_b, correlation
FROM pairs JOIN names a ON a.place = place_a JOIN names b ON b.place = place_b WHERE a.feature < b.feature"""


def _store_columns_sql(group: str, key: str) -> str:
    columns = [
        key,
        *GROUP_SCHEMAS[group].values,
        "eventtime",
        "write_time",
        "api_invocation_time",
        "is_deleted",
    ]
    return f"""SELECT {MODALITIES.index(group)} AS store_no, '{group}' AS modality, {len(columns)} AS width,
        unnest(range({len(columns)})) AS position, unnest([{quote_literals(columns)}]) AS feature"""


TRAINING_FEATURE_LIST = f"""{_CASES},
listed AS (
    SELECT *, row_number() OVER (PARTITION BY feature ORDER BY store_no) - 1 AS earlier
    FROM ({union_over_groups(_store_columns_sql)}))
SELECT (row_number() OVER (ORDER BY store_no, position) - 1)::INT AS column_no,
    CASE WHEN earlier = 0 THEN feature ELSE feature || '.' || earlier END AS column_name, modality,
    CASE WHEN position = 0 THEN 'id' WHEN position >= width - 4 THEN 'bookkeeping'
        WHEN feature IN ('imagename', 'maskname') THEN 'provenance' WHEN feature LIKE '%diagnostics%' THEN 'diagnostics'
        WHEN feature = 'survivalstatus' THEN 'label' WHEN feature IN ({quote_literals(LEAKAGE_COLUMNS)}) THEN 'leakage'
        ELSE 'feature' END AS role,
    place::INT AS feature_no, n_nonzero
FROM listed LEFT JOIN names USING (feature, modality) LEFT JOIN moments USING (place)"""
