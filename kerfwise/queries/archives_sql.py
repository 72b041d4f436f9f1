"""DuckDB reference queries for :mod:`kerfwise.queries.archives`."""

from kerfwise.domain import CHANNELS, PARAMETER_KEYS, PARAMETERS
from kerfwise.queries.signals_sql import number


def _text_field_sql(column_name: str) -> str:
    return f"nullif(fields[list_position(header, '{column_name.lower()}')], '')"


WITH_FILES = rf"""
WITH files AS (
    SELECT *, regexp_replace(file_path, '/[^/]*$', '') AS folder,
           split_part(file_path, '/', 1) AS machine, split_part(file_path, '/', 2) AS dataset
    FROM archive_files WHERE contains(file_path, '/')
    QUALIFY file_id = max(file_id) OVER (PARTITION BY archive_name, file_path)
), pairs AS (
    SELECT l.file_id AS label_file_id, max(s.file_id) AS signal_file_id, archive_name, folder, l.machine, l.dataset
    FROM files l JOIN files s USING (archive_name, folder)
    WHERE suffix(l.file_path, 'label.csv') AND suffix(s.file_path, 'mtc.csv')
    GROUP BY ALL
), parsed AS (
    SELECT *, [
        [
            if(prefix(field, '"'), replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'), field)
            FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1)
        ]
        FOR line IN string_split_regex(ltrim(body, chr(65279)), '\r?\n') IF line != ''
    ] AS lines
    FROM files
), records AS (
    SELECT file_id, file_path, machine, dataset, [lower(name) FOR name IN lines[1]] AS header,
           unnest(lines[2:]) AS fields, unnest(range(1, len(lines))) AS line_no
    FROM parsed
), signals AS (
    SELECT file_id, line_no, machine, dataset, {number(_text_field_sql("time"))} AS time_s,
           {", ".join(f"{number(_text_field_sql(channel))} AS {channel}" for channel in CHANNELS)}
    FROM records WHERE suffix(file_path, 'mtc.csv')
), intervals AS (
    SELECT file_id, line_no, machine, dataset, {number(_text_field_sql("start"))} AS start_s, {number(_text_field_sql("end"))} AS end_s,
           CASE {number(_text_field_sql("label"))} WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 2 THEN 2 END AS label,
           {_text_field_sql("direction")} AS direction,
           {", ".join(f"{number(_text_field_sql(key))} AS {name}" for key, name in zip(PARAMETER_KEYS, PARAMETERS))},
           {_text_field_sql("tool")} AS tool, {_text_field_sql("workpiece")} AS workpiece
    FROM records WHERE suffix(file_path, 'label.csv')
)"""

FILE_PAIRS_SQL = f"{WITH_FILES} SELECT * FROM pairs"

SIGNAL_RECORDS_SQL = f"{WITH_FILES} SELECT * FROM signals"

LABEL_RECORDS_SQL = f"{WITH_FILES} SELECT * FROM intervals"
