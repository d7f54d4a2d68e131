"""DuckDB equivalents of the expression matrix queries."""

from cohortfuse.plans.clinical_sql import COHORT_FILTER
from cohortfuse.plans.common_sql import (
    current,
    expand_template,
    finite,
    missing,
    number,
    quote_literals,
)
from cohortfuse.schemas import EXCLUDED_CASES, PANEL_GENES

_MATRICES = f"""
WITH lines AS (SELECT *, string_split(line_text, chr(9)) AS fields FROM expression_lines),
gene_lines AS (SELECT *, fields[1] AS gene FROM lines WHERE line_no != 0 AND line_text != ''),
cases AS (
    SELECT * FROM (SELECT matrix_file, unnest(range(len(fields)))::INT AS column_no, unnest(fields) AS case_id
        FROM lines WHERE line_no = 0)
    WHERE column_no > 0 AND case_id != ''),
cells AS (
    SELECT matrix_file, line_no, column_no, case_id, gene, {number("fields[column_no + 1]")} AS expression
    FROM gene_lines JOIN cases USING (matrix_file)),
files AS (
    SELECT matrix_file, bool_or(line_no = 0) AS has_header,
        coalesce(max(len(fields) - 1) FILTER (line_no = 0), 0)::INT AS n_cases
    FROM lines GROUP BY 1),
panel AS (
    SELECT matrix_file, gene, count(line_no) AS n
    FROM (SELECT matrix_file, unnest([{quote_literals(PANEL_GENES).upper()}]) AS gene FROM files)
    LEFT JOIN gene_lines USING (matrix_file, gene) GROUP BY 1, 2),
verdicts AS (
    SELECT matrix_file, coalesce(string_agg(gene, ',' ORDER BY gene) FILTER (n = 0), '') AS absent_genes,
        coalesce(string_agg(gene, ',' ORDER BY gene) FILTER (n > 1), '') AS doubled_genes,
        bool_and(has_header AND n = 1) AS accepted
    FROM panel JOIN files USING (matrix_file) GROUP BY 1),
records AS (
    SELECT matrix_file, column_no, case_id,
        {expand_template("coalesce(max(expression) FILTER (gene = upper('@')), 0) AS @", PANEL_GENES)}
    FROM cells JOIN verdicts USING (matrix_file)
    WHERE accepted AND case_id NOT IN ({quote_literals(EXCLUDED_CASES)}) GROUP BY 1, 2, 3)"""

# The ingest job's records, excluding the run timestamp, which the SQL query cannot reproduce.
GENOMIC_RECORDS = f"{_MATRICES} SELECT * FROM records"

EXPRESSION_TRANSPOSE = f"{_MATRICES} SELECT * FROM cells"

EXPRESSION_MATRIX_CHECK = f"""{_MATRICES}
SELECT matrix_file, has_header, n_cases, count(line_no) AS n_gene_lines,
    count(*) FILTER (len(fields) - 1 != n_cases) AS n_ragged,
    coalesce(sum(len([c FOR c IN fields[2:] IF NOT {missing("c")} AND {number("c")} IS NULL])), 0)::BIGINT
        AS n_bad_cells,
    absent_genes, doubled_genes, accepted
FROM files JOIN verdicts USING (matrix_file) LEFT JOIN gene_lines USING (matrix_file) GROUP BY ALL"""

GENOMIC_DROP_LIST = f"""{_MATRICES}
SELECT * FROM (
    SELECT case_id,
        CASE WHEN case_id IN (SELECT case_id FROM clinical_cases WHERE {COHORT_FILTER}) THEN 'usable'
            WHEN case_id IN (SELECT case_id FROM clinical_cases) THEN 'rejected' ELSE 'no_record' END AS state,
        case_id IN ({quote_literals(EXCLUDED_CASES)}) AS listed, n_columns
    FROM (SELECT case_id, count(*) AS n_columns FROM cases GROUP BY 1))
WHERE listed OR state != 'usable'"""

GENOMIC_REFRESH_MERGE = f"""{_MATRICES},
stored AS {current("genomic")}
SELECT case_id, CASE WHEN case_id IN (SELECT case_id FROM stored) THEN 'updated' ELSE 'inserted' END AS action,
    {expand_template("@", PANEL_GENES)}
FROM records QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY matrix_file DESC, column_no DESC) = 1
UNION ALL
SELECT case_id, 'kept', {expand_template(finite("@"), PANEL_GENES)} FROM stored ANTI JOIN records USING (case_id)"""
