"""SQL equivalents of the queries in :mod:`kerfwise.queries.matrices` whose results do not depend on random sampling."""

from kerfwise.queries.signals_sql import WITH_FEATURES

_SPLIT_EXPR = "CASE site WHEN 'lab_a' THEN 'train' WHEN 'lab_b' THEN 'val' WHEN 'plant' THEN 'test' END AS split"

WITH_MATRIX = f"""{WITH_FEATURES}, divided AS (
    SELECT segment_id, label, {_SPLIT_EXPR} FROM usable LEFT JOIN machines USING (machine)
), raw AS (
    SELECT segment_id, label, split, feature, position, coalesce(x, 0) AS x
    FROM features JOIN variation USING (feature) JOIN divided USING (segment_id) WHERE kept
), scaler AS (
    SELECT feature, position, avg(x) AS mean_value, if(min(x) = max(x), 1, stddev_pop(x)) AS std_value
    FROM raw WHERE split = 'train' GROUP BY ALL
)"""

MATRIX_BY_MACHINE_SQL = f"""{WITH_MATRIX}
SELECT segment_id, feature, label, split, (x - mean_value) / std_value AS scaled_value
FROM raw LEFT JOIN scaler USING (feature)
"""

SEGMENT_SCALER_SQL = f"{WITH_MATRIX} SELECT feature, mean_value, std_value FROM scaler"

MACHINE_SPLIT_SQL = f"SELECT segment_id, machine, label, {_SPLIT_EXPR} FROM cut_labels LEFT JOIN machines USING (machine)"

SPLIT_CROSSTAB_SQL = f"""{WITH_MATRIX}, placed AS (
    SELECT * FROM divided WHERE split IS NOT NULL
), grid AS (
    SELECT split, unnest((SELECT list(DISTINCT label) FROM placed)) AS label FROM (SELECT DISTINCT split FROM placed)
)
SELECT split, label, count(segment_id) AS segments FROM grid LEFT JOIN placed USING (split, label) GROUP BY ALL
"""

CLASS_DISTRIBUTION_SQL = f"""{WITH_MATRIX}, classes AS (
    SELECT label, count(*) AS n, greatest(1, round_even(n * 0.15::DOUBLE, 0)) AS test, least(test, n - test) AS val
    FROM usable GROUP BY label
)
SELECT unnest(['train', 'val', 'test']) AS split, label, unnest([n - val - test, val, test])::BIGINT AS segments
FROM classes
"""

CLASS_WEIGHTS_SQL = f"""{WITH_MATRIX}
SELECT segment_id, label, count(*) OVER (PARTITION BY label) AS class_rows,
       count(*) OVER () / (count(DISTINCT label) OVER () * class_rows) AS weight
FROM divided WHERE split IN ('train', 'val')
"""

CLASS_NEIGHBOURS_SQL = f"""{WITH_MATRIX}, points AS (
    SELECT segment_id, label, list(x ORDER BY position) AS vector, count(*) OVER (PARTITION BY label) AS class_rows
    FROM raw WHERE split = 'train' GROUP BY segment_id, label
), distances AS (
    SELECT a.segment_id, label, b.segment_id AS neighbour_id, list_distance(a.vector, b.vector) AS distance
    FROM points a JOIN points b USING (label)
    WHERE a.segment_id != b.segment_id AND a.class_rows < (SELECT max(class_rows) FROM points)
)
SELECT segment_id,
       row_number() OVER (PARTITION BY segment_id ORDER BY round(distance, 6), neighbour_id)::INT AS neighbour_rank,
       label, neighbour_id, distance
FROM distances QUALIFY neighbour_rank <= 5
"""
