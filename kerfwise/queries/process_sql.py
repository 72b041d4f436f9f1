"""SQL equivalents of the queries in :mod:`kerfwise.queries.process` whose results do not depend on random sampling."""

from kerfwise.domain import MEASUREMENTS, REQUEST_MEASUREMENTS, TYPE_FLAGS


def _expand_for_measures(template: str) -> str:
    """Build a select list by substituting each measurement column for ``$`` in ``template``."""
    return ", ".join(
        f"{template.replace('$', name)} AS {name}" for name in MEASUREMENTS
    )


def _fill_with_mode_sql(column: str) -> str:
    mode_query = f"SELECT {column} FROM process_readings WHERE {column} != '' GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1"
    return f"coalesce(nullif({column}, ''), ({mode_query})) AS {column}"


_Q1 = "quantile_cont($, 0.25) OVER ()"
_Q3 = "quantile_cont($, 0.75) OVER ()"
_IQR_MARGIN = f"1.5 * ({_Q3} - {_Q1})"
_CLIPPED_EXPRS = _expand_for_measures(
    f"if($ IS NULL, NULL, least(greatest($, {_Q1} - {_IQR_MARGIN}), {_Q3} + {_IQR_MARGIN}))"
)
_SCALED_COLUMNS = [*MEASUREMENTS, "temp_diff", "power"]

WITH_CLEANED = f"""
WITH finite AS (
    SELECT * REPLACE ({_expand_for_measures("if(isfinite($), $, NULL)")}) FROM process_readings
), filled AS (
    SELECT * REPLACE (
        {_expand_for_measures("coalesce($, median($) OVER ())")}, {_fill_with_mode_sql("product_id")}, {_fill_with_mode_sql("product_type")}
    )
    FROM finite
), cleaned AS (
    SELECT *, process_temp_k - air_temp_k AS temp_diff, speed_rpm * torque_nm AS power,
           if(wear_min > 253, 0, 253 - wear_min) AS rul
    FROM (SELECT * REPLACE ({_CLIPPED_EXPRS}) FROM filled)
), scaler AS (
    SELECT feature, avg(x) AS mean_value, if(min(x) = max(x), 1, stddev_pop(x)) AS std_value
    FROM (SELECT unnest({_SCALED_COLUMNS}) AS feature, unnest([{", ".join(_SCALED_COLUMNS)}]) AS x FROM cleaned)
    RIGHT JOIN (SELECT unnest({_SCALED_COLUMNS}) AS feature) USING (feature)
    GROUP BY feature
)"""

FILLED_READINGS_SQL = f"{WITH_CLEANED} SELECT * FROM filled"

CLIPPED_MEASURES_SQL = f"{WITH_CLEANED} SELECT udi, {_CLIPPED_EXPRS} FROM finite"

LIFE_TARGET_SQL = f"""{WITH_CLEANED}
SELECT count(rul) AS n, round(avg(rul), 3) AS mean_rul, round(stddev_samp(rul), 3) AS std_rul,
       round(min(rul), 3) AS min_rul, round(quantile_cont(rul, 0.25), 3) AS q1_rul, round(median(rul), 3) AS median_rul,
       round(quantile_cont(rul, 0.75), 3) AS q3_rul, round(max(rul), 3) AS max_rul
FROM cleaned
"""

PROCESS_SCALER_SQL = f"{WITH_CLEANED} SELECT * FROM scaler"

RESTORED_READINGS_SQL = f"""{WITH_CLEANED}
SELECT udi, if(product_type IN ('L', 'H'), product_type, 'M') AS product_type, {", ".join(MEASUREMENTS)} FROM cleaned
"""

_RULE_INPUTS = {
    **{flag: f"if(product_type = '{name}', 1, 0)" for flag, name in TYPE_FLAGS.items()},
    **{name: name for name in (*REQUEST_MEASUREMENTS, "temp_diff", "power")},
}
_RULE_LEVEL_TEMPLATE = """, cuts{0} AS (
    SELECT node, input, x, lead(x) OVER rising AS above,
           count(*) OVER up_to * var_pop(rul) OVER up_to + count(*) OVER beyond * var_pop(rul) OVER beyond AS error,
           count(*) OVER whole * var_pop(rul) OVER whole AS undivided,
           min(rul) OVER whole < max(rul) OVER whole AS varies
    FROM (SELECT node, rul, generate_subscripts(xs, 1) AS input, unnest(xs) AS x FROM level{0})
    WINDOW whole AS (PARTITION BY node, input), rising AS (whole ORDER BY x, rul),
           up_to AS (whole ORDER BY x, rul ROWS UNBOUNDED PRECEDING),
           beyond AS (whole ORDER BY x, rul ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
), rules{0} AS (
    SELECT DISTINCT ON (node) node, input, (x + above) / 2 AS threshold FROM cuts{0} WHERE varies AND above - x > 1e-7
    QUALIFY error <= min(error) OVER (PARTITION BY node) + 1e-9 * undivided ORDER BY ALL
), level{1} AS (
    SELECT 2 * node + if(xs[input] <= threshold, 0, 1) AS node, rul, xs FROM level{0} JOIN rules{0} USING (node)
)"""

THRESHOLD_RULES_SQL = f"""{WITH_CLEANED}, level0 AS (
    SELECT 1 AS node, rul, [{", ".join(_RULE_INPUTS.values())}] AS xs FROM cleaned WHERE rul IS NOT NULL
){"".join(_RULE_LEVEL_TEMPLATE.format(level, level + 1) for level in range(4))}
SELECT node, count(*) AS n_rows, avg(rul) AS mean_rul, {list(_RULE_INPUTS)}[input] AS feature, threshold
FROM ({" UNION ALL ".join(f"FROM level{level}" for level in range(5))})
LEFT JOIN ({" UNION ALL ".join(f"FROM rules{level}" for level in range(4))}) USING (node)
GROUP BY ALL
"""
