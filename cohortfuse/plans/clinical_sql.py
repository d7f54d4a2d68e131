"""DuckDB reference implementations of the clinical queries."""

from cohortfuse.plans.common_sql import (
    expand_template,
    integer,
    missing,
    number,
    quote_literals,
)
from cohortfuse.schemas import CATEGORY_HEADERS, CLINICAL_HEADERS, CLINICAL_INDICATORS

_IN_COHORT = f"NOT {missing('case_id')} AND case_id NOT LIKE '%AMC%'"
COHORT_FILTER = f"""{_IN_COHORT} AND weight_lbs IS DISTINCT FROM 'Not Collected'
    AND pack_years IS DISTINCT FROM 'Not Collected'"""


def _unpivot_sql(headers: dict[str, str]) -> str:
    return f"""(SELECT row_id, unnest([{quote_literals(headers)}]) AS source_column,
        unnest([{quote_literals(headers.values())}]) AS header, unnest([{expand_template("@", headers)}]) AS cell FROM clinical_cases)"""


_CATEGORIES = f"""categories AS (
    SELECT *, regexp_replace(header || '_' || cell, '[- %/<>()=,:]', '', 'g') AS uncut,
        lower(CASE WHEN length(uncut) >= 64 THEN uncut[1:60] ELSE uncut END) AS feature_name
    FROM {_unpivot_sql(CATEGORY_HEADERS)} WHERE NOT {missing("cell")})"""

_ACTIVE_INDICATORS = f"""WITH {_CATEGORIES}, named AS (SELECT row_id, list(feature_name) AS names FROM categories GROUP BY 1),
kept AS (
    SELECT *, coalesce(names, []) AS switched_on FROM clinical_cases LEFT JOIN named USING (row_id) WHERE {COHORT_FILTER})"""

# Expected output of the ingest job, excluding the event time, which depends on when the job runs.
CLINICAL_RECORDS = f"""{_ACTIVE_INDICATORS}
SELECT row_id, case_id, coalesce(array_to_string(list_sort(switched_on), ','), '') AS indicators,
    coalesce({number("age_years")}, 0) AS ageathistologicaldiagnosis,
    coalesce({number("weight_lbs")}, 0) AS weightlbs,
    coalesce({number("pack_years")}, 0) AS packyears,
    coalesce({number("days_to_death")}, 0) AS timetodeathdays,
    coalesce({number("days_ct_to_surgery")}, 0) AS daysbetweenctandsurgery,
    CASE WHEN survival_status = 'Dead' THEN '1' WHEN survival_status = 'Alive' OR {missing("survival_status")} THEN '0'
        ELSE survival_status END AS survivalstatus
FROM kept"""

CLINICAL_ENCODE_STORED_SCHEMA = f"""{_ACTIVE_INDICATORS}
SELECT row_id, case_id, [list_contains(switched_on, name)::BIGINT FOR name IN known] AS indicators,
    len([name FOR name IN switched_on IF NOT list_contains(known, name)])::INT AS n_unseen
FROM (SELECT *, [{quote_literals(CLINICAL_INDICATORS)}] AS known FROM kept)"""

CLINICAL_TYPE_INFERENCE = f"""
WITH counts AS (
    SELECT source_column, header, count(*) FILTER ({missing("cell")}) AS n_missing,
        count({integer("cell")}) AS n_integer, count({number("cell")}) - n_integer AS n_fractional,
        count(*) - n_missing - n_integer - n_fractional AS n_text
    FROM {_unpivot_sql(CLINICAL_HEADERS)} GROUP BY 1, 2)
SELECT source_column,
    CASE header WHEN 'Case ID' THEN 'case_id' ELSE lower(regexp_replace(header, '[- %/<>()=,:]', '', 'g')) END
        AS feature_name,
    CASE WHEN n_text > 0 THEN 'String' WHEN n_fractional > 0 OR n_missing > 0 THEN 'Fractional' ELSE 'Integral' END
        AS feature_type,
    n_missing, n_integer, n_fractional, n_text
FROM counts"""

CLINICAL_COHORT_VERDICTS = f"""
SELECT row_id, case_id,
    CASE WHEN {missing("case_id")} THEN 'no_id' WHEN case_id LIKE '%AMC%' THEN 'other_cohort'
        WHEN weight_lbs = 'Not Collected' THEN 'weight_not_collected'
        WHEN pack_years = 'Not Collected' THEN 'pack_years_not_collected' ELSE 'kept' END AS verdict,
    coalesce(case_id LIKE 'R01-%', false) AS has_study_prefix,
    CASE WHEN {missing("case_id")} THEN 0 ELSE count(*) OVER (PARTITION BY case_id) END AS n_same_id,
    CASE WHEN {missing("survival_status")} THEN 'missing' WHEN survival_status = 'Dead' THEN 'dead'
        WHEN survival_status = 'Alive' THEN 'alive' ELSE 'other' END AS outcome
FROM clinical_cases"""

CLINICAL_ONEHOT_VOCABULARY = f"""WITH {_CATEGORIES}
SELECT source_column, cell AS category,
    (row_number() OVER (PARTITION BY source_column ORDER BY cell) - 1)::INT AS position,
    feature_name, count(*) AS n_rows, length(uncut) >= 64 AS was_cut,
    count(*) OVER (PARTITION BY feature_name) > 1 AS clash
FROM categories WHERE row_id IN (SELECT row_id FROM clinical_cases WHERE {_IN_COHORT})
GROUP BY source_column, cell, uncut, feature_name"""
