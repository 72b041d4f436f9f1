"""SQL equivalents of the :mod:`kerfwise.queries.streams` job outputs after all input has been processed."""

from kerfwise.queries.archives_sql import WITH_FILES
from kerfwise.queries.requests_sql import WITH_HITS

DIAGNOSIS_HITS_SQL = (
    f"{WITH_HITS} SELECT request_id, hit_rank, entry_id, similarity FROM hits"
)

LOG_TOTALS_SQL = """
SELECT left(ts, 10) AS log_day, kind, count(*) AS records, max(log_id) AS newest_log_id,
       arg_max(ts, log_id) AS newest_ts
FROM prediction_log GROUP BY ALL
"""

CUTS_PER_RUN_SQL = f"""{WITH_FILES}, cuts AS (
    SELECT label_file_id, i.line_no, i.label, count(s.time_s) AS n
    FROM pairs JOIN intervals i ON i.file_id = label_file_id
    LEFT JOIN signals s ON s.file_id = signal_file_id AND s.time_s BETWEEN i.start_s AND i.end_s
    GROUP BY ALL
)
SELECT label_file_id, signal_file_id, machine, dataset, count(label) FILTER (n >= 2) AS usable,
       count(label) FILTER (n < 2) AS skipped, count(line_no) - count(label) AS bad_labels
FROM pairs LEFT JOIN cuts USING (label_file_id) GROUP BY ALL
"""
