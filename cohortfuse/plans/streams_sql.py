"""DuckDB reference queries for each stream's expected output after it has processed all input."""

from cohortfuse.plans.clinical_sql import CLINICAL_ONEHOT_VOCABULARY
from cohortfuse.plans.common_sql import (
    STORED_ROWS,
    expand_template,
    integer,
    number,
    quote_literals,
    utc_day,
)
from cohortfuse.plans.endpoints_sql import CONFUSION_COUNTS, REPLIES
from cohortfuse.plans.imaging_sql import STUDIES
from cohortfuse.plans.store_sql import JUDGED_PUTS, PUTS
from cohortfuse.schemas import MODALITIES

STREAM_PUT_INGEST = f"""{PUTS}
SELECT put_id, feature_group, record_id, eventtime, sent_at AS api_invocation_time, n_values FROM accepted"""

_NUMBERS = (
    "ageathistologicaldiagnosis",
    "weightlbs",
    "packyears",
    "timetodeathdays",
    "daysbetweenctandsurgery",
)
_NAMES = "coalesce(string_agg(name, ',' ORDER BY name) FILTER (defined.kind = 'bigint' AND {}), '')"

STREAM_PUT_EXISTING_GROUP = f"""
WITH defined AS (
    SELECT 'clinical' AS feature_group, * FROM (
        SELECT feature_name AS name, 'bigint' AS kind FROM ({CLINICAL_ONEHOT_VOCABULARY})
        UNION SELECT unnest([{quote_literals(_NUMBERS)}]), 'double'
        UNION VALUES ('case_id', 'id'), ('survivalstatus', 'string'), ('eventtime', 'time'))),
{JUDGED_PUTS},
appended AS (
    SELECT put_id, record_id AS case_id,
        {_NAMES.format(f"{integer('content')} = 1")} AS indicators,
        {_NAMES.format("content IS NULL")} AS null_indicators,
        {expand_template(f"max({number('content')}) FILTER (name = '@') AS @", _NUMBERS)},
        max(content) FILTER (name = 'survivalstatus') AS survivalstatus, eventtime
    FROM accepted JOIN defined USING (feature_group) LEFT JOIN entries USING (put_id, name)
    GROUP BY put_id, record_id, eventtime)
SELECT put_id, feature_group, verdict, appended.* EXCLUDE (put_id) FROM judged LEFT JOIN appended USING (put_id)"""

STREAM_LATEST_RECORDS = f"{PUTS} SELECT feature_group, record_id, put_id, eventtime, sent_at, n_values FROM best"

STREAM_COMPLETENESS = """
SELECT to_timestamp(step * 15) AS interval_start, count(*) AS n_written,
    (sum(count(*)) OVER (ORDER BY step))::BIGINT AS n_total, n_total >= 123 AS complete
FROM (SELECT epoch_us(write_time) // 15000000 AS step FROM imaging_store) GROUP BY step"""

STREAM_CASE_READINESS = f"""
SELECT record_id AS case_id, {expand_template("min(write_time) FILTER (feature_group = '@') AS @_at", MODALITIES)},
    greatest(genomic_at, clinical_at, imaging_at) AS ready_at,
    CASE {expand_template("WHEN @_at = ready_at THEN '@'", MODALITIES, " ")} END AS waited_for
FROM ({STORED_ROWS}) WHERE NOT is_deleted GROUP BY 1 HAVING count(DISTINCT feature_group) = 3"""

STREAM_STUDY_ARRIVALS = f"""{STUDIES},
uids AS (
    SELECT subject, study_uid, list(arrived_at ORDER BY arrived_at)[10] AS tenth_at
    FROM (SELECT subject, study_uid, sop_uid, min(arrived_at) AS arrived_at FROM images
        WHERE modality = 'CT' AND sop_uid IS NOT NULL GROUP BY ALL)
    GROUP BY ALL)
SELECT subject, study_uid, n_ct_uids, n_seg, min(arrived_at) AS first_at, max(arrived_at) AS last_at,
    min(greatest(arrived_at, tenth_at)) FILTER (modality = 'SEG' AND n_ct_uids >= 10) AS ready_at
FROM images JOIN catalogue USING (subject, study_uid) LEFT JOIN uids USING (subject, study_uid) GROUP BY ALL"""

STREAM_VOLUME_REFRESH = f"""{STUDIES}
SELECT subject, study_uid, max(z) + 1 AS nz, count(*) AS n_voxels, sum(intensity)::BIGINT AS intensity_sum,
    count(*) FILTER (mask_label = 1) AS n_region,
    coalesce(sum(intensity) FILTER (mask_label = 1), 0)::BIGINT AS region_sum
FROM converted JOIN stacked USING (subject) GROUP BY 1, 2"""

STREAM_ENDPOINT_METRICS = f"""{REPLIES}
SELECT model_name, {utc_day("epoch(replied_at)")} AS reply_date, count(DISTINCT request_id) AS n_replies,
    count(*) FILTER (NOT sound) AS n_unsound, {CONFUSION_COUNTS}, avg((truth = prediction)::INT) AS accuracy
FROM (SELECT request_id, model_name, replied_at, sound FROM parsed) LEFT JOIN judged USING (request_id, model_name)
GROUP BY 1, 2"""
