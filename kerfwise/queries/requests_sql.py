"""SQL equivalents of the :mod:`kerfwise.queries.requests` queries that do not depend on a trained model."""

from kerfwise.domain import (
    PARAMETER_KEYS,
    REQUEST_MEASUREMENTS,
    SIGNAL_FEATURES,
    TYPE_FLAGS,
)
from kerfwise.plans.life_table import INPUT_COLUMNS
from kerfwise.plans.segment_matrix import CUT_SETTINGS
from kerfwise.queries.matrices_sql import WITH_MATRIX
from kerfwise.queries.process_sql import WITH_CLEANED
from kerfwise.queries.search_sql import WHITESPACE_PATTERN, WITH_KNOWLEDGE

_VALIDATED_STATUS_SQL = f"""
    SELECT DISTINCT ON (request_id) *,
           [key FOR key IN {list(PARAMETER_KEYS)} IF NOT map_contains(params, key)][1] AS absent_parameter,
           [key FOR key IN {list(SIGNAL_FEATURES)} IF NOT map_contains(signals, key)][1] AS absent_signal,
           [x FOR x IN map_values(params) || map_values(signals) IF x IS NULL OR NOT isfinite(x)] AS unusable,
           CASE WHEN direction IS NULL OR params IS NULL OR signals IS NULL THEN 'missing_field'
                WHEN len(unusable) > 0 THEN 'non_finite'
                WHEN absent_parameter IS NOT NULL THEN 'missing_parameter'
                WHEN absent_signal IS NOT NULL THEN 'missing_signal' END AS reject_reason
    FROM status_requests"""

_VALIDATED_LIFE_SQL = f"""
    SELECT DISTINCT *,
           CASE WHEN {" OR ".join(f"{name} IS NULL" for name in REQUEST_MEASUREMENTS)} THEN 'missing_field'
                WHEN {" OR ".join(f"NOT isfinite({name})" for name in REQUEST_MEASUREMENTS)} THEN 'non_finite'
           END AS reject_reason
    FROM life_requests"""

_VALIDATED_DIAGNOSIS_SQL = f"""
    SELECT DISTINCT *,
           CASE WHEN query_text IS NULL THEN 'missing_field' WHEN top_k NOT BETWEEN 1 AND 10 THEN 'bad_top_k'
                WHEN regexp_full_match(query_text, '{WHITESPACE_PATTERN}*') THEN 'blank_query' END AS reject_reason
    FROM diagnosis_requests"""

REQUEST_VALIDATION_SQL = f"""
SELECT 'status' AS kind, request_id, reject_reason,
       CASE reject_reason WHEN 'missing_parameter' THEN absent_parameter WHEN 'missing_signal' THEN absent_signal
       END AS missing_name
FROM ({_VALIDATED_STATUS_SQL})
UNION ALL SELECT 'rul', request_id, reject_reason, NULL FROM ({_VALIDATED_LIFE_SQL})
UNION ALL SELECT 'diagnosis', request_id, reject_reason, NULL FROM ({_VALIDATED_DIAGNOSIS_SQL})
"""

STATUS_INPUTS_SQL = f"""{WITH_MATRIX}, accepted AS (
    SELECT * FROM ({_VALIDATED_STATUS_SQL}) WHERE reject_reason IS NULL
), sent AS (
    SELECT request_id, unnest(map_keys(signals)) AS feature, unnest(map_values(signals)) AS x FROM accepted
)
SELECT request_id, unnest(range(1, 9))::INT AS input_no, unnest({list(CUT_SETTINGS)}) AS feature,
       unnest([if(upper(direction) = name, 1, 0)::DOUBLE FOR name IN ['UP', 'DOWN']]
              || [params[key] FOR key IN {list(PARAMETER_KEYS)}]) AS input_value
FROM accepted
UNION ALL
SELECT request_id, 8 + row_number() OVER (PARTITION BY request_id ORDER BY position)::INT, feature,
       (x - mean_value) / std_value
FROM sent JOIN scaler USING (feature)
"""


def _life_input_sql(feature: str) -> str:
    if feature in TYPE_FLAGS:
        return f"if(upper(coalesce(nullif(product_type, ''), 'M')) = '{TYPE_FLAGS[feature]}', 1, 0)"
    return f"(SELECT ({feature} - mean_value) / std_value FROM scaler WHERE feature = '{feature}')"


LIFE_INPUTS_SQL = f"""{WITH_CLEANED}, accepted AS (
    SELECT *, process_temp_k - air_temp_k AS temp_diff, speed_rpm * torque_nm AS power
    FROM ({_VALIDATED_LIFE_SQL}) WHERE reject_reason IS NULL
)
SELECT request_id, {", ".join(f"{_life_input_sql(name)} AS {column}" for name, column in INPUT_COLUMNS.items())}
FROM accepted
"""

WITH_HITS = f"""{WITH_KNOWLEDGE}, accepted AS (
    SELECT * FROM ({_VALIDATED_DIAGNOSIS_SQL}) WHERE reject_reason IS NULL
), hits AS (
    SELECT request_id, hit_rank, entry_id, round(similarity, 4) AS similarity, status, keywords, cause, solution
    FROM accepted JOIN similarities ON query = request_id JOIN knowledge_entries ON document = entry_id
    WHERE hit_rank <= coalesce(top_k, 3)
)"""

DIAGNOSES_SQL = f"{WITH_HITS} SELECT * FROM hits"

APPENDED_LOG_SQL = f"""{WITH_HITS}, results AS (
    SELECT request_id, string_agg(coalesce(status, ''), '；' ORDER BY hit_rank) AS statuses,
           arg_min(similarity, hit_rank) AS confidence
    FROM hits GROUP BY request_id
)
SELECT * FROM prediction_log
UNION ALL
SELECT (SELECT coalesce(max(log_id), 0) FROM prediction_log) + row_number() OVER (ORDER BY received_at, request_id),
       strftime(received_at, '%Y-%m-%dT%H:%M:%S'), 'diagnosis',
       regexp_replace(query_text, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g'),
       coalesce(nullif(statuses, ''), '未匹配'), confidence
FROM accepted LEFT JOIN results USING (request_id)
"""

LATEST_RECORDS_SQL = """
SELECT log_id, row_number() OVER (ORDER BY log_id DESC)::INT AS recency, * EXCLUDE (log_id)
FROM prediction_log QUALIFY recency <= 50
"""

LATEST_SUMMARY_SQL = """
WITH latest AS (SELECT * FROM prediction_log ORDER BY log_id DESC LIMIT 100)
SELECT kind, count(*) AS records, (SELECT count(*) FROM latest) AS total_records, count(*) OVER () AS kinds,
       (SELECT left(arg_max(ts, log_id), 19) FROM latest) AS newest_ts
FROM latest GROUP BY kind
"""
