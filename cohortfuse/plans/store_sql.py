"""DuckDB reference queries for feature groups and put requests."""

from cohortfuse.plans.common_sql import (
    STORED_ROWS,
    current,
    populated_count_sql,
    finite,
    integer,
    latest,
    missing,
    number,
    union_over_groups,
    quote_literals,
    utc_day,
)
from cohortfuse.schemas import GROUP_SCHEMAS


def _get_column_types(group: str, key: str) -> dict[str, str]:
    return {key: "id", **GROUP_SCHEMAS[group].values, "eventtime": "time"}


def _list_columns_sql(group: str, key: str) -> str:
    column_types = _get_column_types(group, key)
    return f"""SELECT '{group}' AS feature_group, unnest([{quote_literals(column_types)}]) AS name,
        unnest([{quote_literals(column_types.values())}]) AS kind, unnest(range({len(column_types)}))::INT AS position"""


def _count_populated_sql(group: str, key: str) -> str:
    count_exprs = (
        f"count({finite(name) if dtype == 'double' else name})"
        for name, dtype in _get_column_types(group, key).items()
    )
    return f"{_list_columns_sql(group, key)}, unnest([{', '.join(count_exprs)}]) AS n_filled FROM {group}_store"


def _latest_rows_sql(group: str, key: str) -> str:
    return f"""SELECT '{group}' AS feature_group, {key} AS record_id, eventtime, write_time, api_invocation_time,
        {populated_count_sql(group)} AS n_values, is_deleted FROM {latest(group)}"""


# CTEs that deduplicate, unnest and validate puts. Requires a ``defined`` table of each group's feature names and types.
JUDGED_PUTS = f"""
puts AS (SELECT * FROM put_records QUALIFY row_number() OVER (PARTITION BY put_id) = 1),
entries AS (
    SELECT put_id, name, kind, CASE WHEN NOT {missing("e.value_as_string")} THEN e.value_as_string END AS content
    FROM (SELECT *, lower(e.feature_name) AS name FROM (SELECT put_id, feature_group, unnest(entries) AS e FROM puts))
    LEFT JOIN defined USING (feature_group, name)),
facts AS (
    SELECT put_id, count(kind) < count(*) OR count(DISTINCT name) < count(*) AS bad_name,
        max(content) FILTER (kind = 'id') AS record_id, max({number("content")}) FILTER (kind = 'time') AS eventtime,
        count(content) FILTER (kind = 'bigint' AND {integer("content")} IS NULL
            OR kind = 'double' AND {number("content")} IS NULL) > 0 AS bad_value,
        (count(content) FILTER (kind NOT IN ('id', 'time')))::INT AS n_values
    FROM entries GROUP BY 1),
judged AS (
    SELECT put_id, feature_group, sent_at, record_id, eventtime, n_values,
        CASE WHEN feature_group NOT IN (SELECT feature_group FROM defined) THEN 'unknown_group'
            WHEN bad_name THEN 'bad_name'
            WHEN record_id IS NULL THEN 'no_id'
            WHEN NOT coalesce(eventtime >= 0 AND eventtime < 4e9, false) THEN 'bad_time'
            WHEN bad_value THEN 'bad_value' ELSE 'ok' END AS verdict
    FROM puts LEFT JOIN facts USING (put_id)),
accepted AS (SELECT * FROM judged WHERE verdict = 'ok'),
best AS (
    SELECT * FROM accepted QUALIFY row_number() OVER (
        PARTITION BY feature_group, record_id ORDER BY eventtime DESC, sent_at DESC, put_id DESC) = 1)"""

PUTS = f"WITH defined AS ({union_over_groups(_list_columns_sql)}), {JUDGED_PUTS}"

STORE_FEATURE_DEFINITIONS = f"""
SELECT feature_group, name AS feature_name, position,
    CASE kind WHEN 'id' THEN 'record_id' WHEN 'time' THEN 'event_time' ELSE 'feature' END AS role,
    CASE WHEN kind IN ('double', 'time') THEN 'Fractional' WHEN kind = 'bigint' THEN 'Integral' ELSE 'String' END
        AS feature_type,
    n_filled
FROM ({union_over_groups(_count_populated_sql)})"""

STORE_CURRENT_RECORDS = f"""
SELECT * EXCLUDE (is_deleted) FROM ({union_over_groups(_latest_rows_sql)})
JOIN (SELECT feature_group, record_id, count(DISTINCT (eventtime, write_time, api_invocation_time)) AS n_versions
    FROM ({STORED_ROWS}) GROUP BY 1, 2) USING (feature_group, record_id)
WHERE NOT is_deleted"""

PUT_RECORD_VALIDATION = f"""{PUTS}
SELECT put_id, feature_group, verdict, CASE WHEN verdict = 'ok' THEN record_id END AS record_id FROM judged"""

PUT_RECORD_DECODE = f"""{PUTS}
SELECT put_id, name AS feature_name, feature_group, record_id, eventtime,
    CASE WHEN kind = 'bigint' THEN {integer("content")} END AS integral_value,
    CASE WHEN kind = 'double' THEN {number("content")} END AS fractional_value,
    CASE WHEN kind = 'string' THEN content END AS string_value
FROM accepted JOIN entries USING (put_id) WHERE kind NOT IN ('id', 'time') AND content IS NOT NULL"""

STORE_APPEND_PUTS = f"""{PUTS}
SELECT feature_group, {utc_day("eventtime")} AS event_date, count(*) - count(put_id) AS n_before,
    count(put_id) AS n_appended, count(*) AS n_after, count(DISTINCT record_id) AS n_ids
FROM (SELECT * FROM ({STORED_ROWS}) UNION ALL BY NAME SELECT * FROM accepted) GROUP BY 1, 2"""

STORE_UPSERT_PUTS = f"""{PUTS},
stored AS ({union_over_groups(_latest_rows_sql)}),
winners AS (
    SELECT best.*, NOT is_deleted AS replaces FROM best LEFT JOIN stored USING (feature_group, record_id)
    WHERE stored.eventtime IS NULL OR best.eventtime >= stored.eventtime)
SELECT feature_group, record_id, CASE WHEN replaces THEN 'updated' ELSE 'inserted' END AS action, put_id,
    eventtime, n_values
FROM winners
UNION ALL
SELECT feature_group, record_id, 'kept', NULL, eventtime, n_values
FROM stored ANTI JOIN winners USING (feature_group, record_id) WHERE NOT is_deleted"""

IMAGING_COMPLETENESS_GATE = f"""
SELECT count(subject) AS n_entries, 123::BIGINT AS expected, count(subject) >= 123 AS complete,
    count(DISTINCT subject) AS n_subjects, (SELECT count(*) FROM {current("imaging")}) AS n_current
FROM imaging_store"""
