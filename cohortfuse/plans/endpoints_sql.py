"""DuckDB equivalents of the endpoint reply queries."""

from cohortfuse.plans.common_sql import number

REPLIES = rf"""
WITH replies AS (SELECT * FROM endpoint_replies QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
parsed AS (
    SELECT *, [{number("p")} FOR p IN regexp_split_to_array(reply_text, '[,\r\n]') IF trim(p, ' ') != ''] AS pieces,
        coalesce(len(cases) > 0 AND len(pieces) = len(cases)
            AND len([p FOR p IN pieces IF p BETWEEN 0 AND 1]) = len(cases), false) AS sound
    FROM replies),
scores AS (
    SELECT request_id, position, model_name, sent.case_id, sent.truth, probability,
        (probability > 0.5)::INT AS prediction
    FROM (SELECT request_id, model_name, unnest(range(len(cases)))::INT AS position, unnest(cases) AS sent,
        unnest(pieces) AS probability FROM parsed WHERE sound)),
judged AS (SELECT * FROM scores WHERE truth IN (0, 1))"""

CONFUSION_COUNTS = """count(*) FILTER (truth = 0 AND prediction = 0) AS tn,
    count(*) FILTER (truth = 0 AND prediction = 1) AS fp, count(*) FILTER (truth = 1 AND prediction = 0) AS fn,
    count(*) FILTER (truth = 1 AND prediction = 1) AS tp"""

_MATRIX = f"""{REPLIES},
cells AS (
    SELECT model_name, truth, prediction, count(position) AS n
    FROM (SELECT DISTINCT model_name, unnest([0, 0, 1, 1]) AS truth, unnest([0, 1, 0, 1]) AS prediction FROM judged)
    LEFT JOIN judged USING (model_name, truth, prediction) GROUP BY 1, 2, 3),
matrix AS (
    SELECT *, sum(n) OVER (PARTITION BY model_name, truth) AS support,
        coalesce(n / nullif(support, 0), 0) AS share_of_truth,
        coalesce(n / nullif(sum(n) OVER (PARTITION BY model_name, prediction), 0), 0) AS share_of_prediction
    FROM cells)"""

ENDPOINT_REPLY_SCORES = f"{REPLIES} SELECT * FROM scores"

CONFUSION_MATRIX = f"{_MATRIX} SELECT * EXCLUDE (support) FROM matrix"

ENDPOINT_EVALUATION_JOB = f"""{_MATRIX},
classes AS (
    SELECT *, coalesce(2 * share_of_truth * share_of_prediction / nullif(share_of_truth + share_of_prediction, 0), 0) f1
    FROM matrix WHERE truth = prediction)
SELECT * FROM (
    SELECT model_name, count(*) AS n, {CONFUSION_COUNTS}, avg((truth = prediction)::INT) AS accuracy
    FROM judged GROUP BY 1)
JOIN (
    SELECT model_name, max(f1) FILTER (truth = 1) AS f1_binary, sum(f1 * support) / sum(support) AS f1_weighted,
        sum(share_of_prediction * support) / sum(support) AS precision_weighted,
        sum(share_of_truth * support) / sum(support) AS recall_weighted
    FROM classes GROUP BY 1) USING (model_name)"""
