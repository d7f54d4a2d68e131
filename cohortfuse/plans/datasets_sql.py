"""The data sets and their reports restated for DuckDB. Here the reports do build the joins."""

from cohortfuse.plans.common_sql import (
    STORED_ROWS,
    current,
    expand_template,
    finite,
    missing,
    number,
)
from cohortfuse.schemas import CLINICAL_INDICATORS, PANEL_GENES, RADIOMIC_FEATURES

_GENES = expand_template(f"{finite('@')} AS @", PANEL_GENES)
_CLINICAL = f"""[{expand_template("@", CLINICAL_INDICATORS)}] AS indicators, ageathistologicaldiagnosis,
    {number("weightlbs")} AS weightlbs, {number("packyears")} AS packyears,
    {finite("timetodeathdays")} AS timetodeathdays, daysbetweenctandsurgery,
    CASE WHEN NOT {missing("survivalstatus")} THEN survivalstatus END AS survivalstatus"""

DATASET_GENOMIC = f"SELECT case_id, {_GENES} FROM genomic_store"

DATASET_GENOMIC_CLINICAL = f"""
SELECT case_id, {_CLINICAL}, {_GENES} FROM clinical_store LEFT JOIN genomic_store USING (case_id)"""

DATASET_THREE_MODALITIES = f"""
SELECT g.case_id, c.case_id AS clinical_case_id, {_GENES}, {_CLINICAL},
    [{expand_template(finite("@"), RADIOMIC_FEATURES)}] AS imaging_features
FROM genomic_store g LEFT JOIN clinical_store c ON c.case_id = g.case_id
LEFT JOIN imaging_store i ON i.subject = c.case_id"""

_GENE_CELLS = f"[{expand_template('@', PANEL_GENES)}]"
_CLINICAL_CELLS = f"""{_GENE_CELLS} || indicators || [ageathistologicaldiagnosis, weightlbs, packyears,
    timetodeathdays, daysbetweenctandsurgery, length(survivalstatus)]"""


def _dataset_shape_sql(data_type: str, dataset: str, cells: str) -> str:
    joined = expand_template(
        "(SELECT count(*) FROM (DESCRIBE @_store))", data_type.split("-"), " + "
    )
    return f"""SELECT '{data_type}' AS data_type, count(*) AS n_rows, count(DISTINCT case_id) AS n_cases,
        ({joined})::INT AS n_columns_joined, max(len(cells))::INT AS n_columns,
        sum(len(cells) - list_count(cells))::BIGINT AS n_null_cells, {"clinical" in data_type} AS has_label
    FROM (SELECT case_id, {cells} AS cells FROM ({dataset}))"""


DATASET_SHAPES = f"""{_dataset_shape_sql("genomic", DATASET_GENOMIC, _GENE_CELLS)}
UNION ALL {_dataset_shape_sql("genomic-clinical", DATASET_GENOMIC_CLINICAL, _CLINICAL_CELLS)}
UNION ALL {_dataset_shape_sql("genomic-clinical-imaging", DATASET_THREE_MODALITIES, _CLINICAL_CELLS + " || imaging_features")}"""

CLASS_COUNTS = f"""
SELECT survivalstatus, count(*) AS n_rows, count(DISTINCT case_id) AS n_cases,
    count(*) / sum(count(*)) OVER () AS share,
    (row_number() OVER (ORDER BY count(*) DESC, survivalstatus))::INT AS position
FROM ({DATASET_THREE_MODALITIES}) WHERE survivalstatus IS NOT NULL GROUP BY 1"""

MODALITY_COVERAGE = f"""
WITH joined AS (SELECT case_id AS record_id, count(*) AS n FROM ({DATASET_THREE_MODALITIES}) GROUP BY 1),
ids AS (
    SELECT record_id IN (SELECT case_id FROM {current("genomic")}) AS has_genomic,
        record_id IN (SELECT case_id FROM {current("clinical")}) AS has_clinical,
        record_id IN (SELECT subject FROM {current("imaging")}) AS has_imaging, coalesce(n, 0) AS n
    FROM (SELECT DISTINCT record_id FROM ({STORED_ROWS})) LEFT JOIN joined USING (record_id))
SELECT has_genomic, has_clinical, has_imaging, count(*) AS n_cases, sum(n)::BIGINT AS n_joined_rows,
    max(n) AS max_joined_rows, count(*) FILTER (n > 1) AS n_multiplied
FROM ids GROUP BY 1, 2, 3"""
