"""SQL equivalents of the queries in :mod:`kerfwise.queries.outcomes`."""

_WITH_SCORES = """
WITH used AS (
    SELECT * FROM model_outcomes WHERE true_label IS NOT NULL AND predicted_label IS NOT NULL
), classes AS (
    SELECT DISTINCT model_name, unnest([true_label, predicted_label]) AS class FROM used
), scores AS (
    SELECT model_name, class,
           count(*) FILTER (true_label = class) AS support,
           count(*) FILTER (predicted_label = class) AS claimed,
           count(*) FILTER (true_label = class AND predicted_label = class) AS correct,
           if(claimed = 0, 0, correct / claimed) AS p, if(support = 0, 0, correct / support) AS r,
           if(correct = 0, 0, 2 * p * r / (p + r)) AS f1
    FROM classes JOIN used USING (model_name) GROUP BY model_name, class
)"""

CONFUSION_MATRIX_SQL = f"""{_WITH_SCORES}, grid AS (
    SELECT model_name, a.class AS true_label, b.class AS predicted_label
    FROM classes a JOIN classes b USING (model_name)
)
SELECT model_name, true_label, predicted_label, count(outcome_id) AS outcomes
FROM grid LEFT JOIN used USING (model_name, true_label, predicted_label) GROUP BY ALL
"""

CLASS_REPORT_SQL = f"""{_WITH_SCORES}
SELECT model_name, class::VARCHAR AS report_line, support, p AS precision_score, r AS recall_score, f1 AS f1_score
FROM scores
UNION ALL
SELECT model_name, 'macro', sum(support)::BIGINT, avg(p), avg(r), avg(f1) FROM scores GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted', sum(support)::BIGINT, sum(p * support) / sum(support), sum(r * support) / sum(support),
       sum(f1 * support) / sum(support)
FROM scores GROUP BY model_name
"""

CLASSIFICATION_METRICS_SQL = f"""{_WITH_SCORES}
SELECT model_name, sum(support)::BIGINT AS outcomes, sum(correct) / sum(support) AS accuracy, avg(f1) AS macro_f1,
       sum(f1 * support) / sum(support) AS weighted_f1
FROM scores GROUP BY model_name
"""

REGRESSION_METRICS_SQL = """
SELECT model_name, count(*) AS outcomes, avg(abs(error)) AS mae, sqrt(avg(error ** 2)) AS rmse,
       CASE WHEN count(*) = 1 THEN NULL WHEN min(true_rul) = max(true_rul) THEN if(mae = 0, 1, 0)
            ELSE 1 - avg(error ** 2) / var_pop(true_rul) END AS r2
FROM (SELECT *, predicted_rul - true_rul AS error FROM model_outcomes)
WHERE isfinite(true_rul) AND isfinite(predicted_rul)
GROUP BY model_name
"""

LIFE_ALERTS_SQL = """
SELECT outcome_id, model_name, round_even(greatest(predicted_rul, 0), 2) AS rul, predicted_rul < 50 AS warning,
       least(1, rul / 253) AS life_fraction
FROM model_outcomes WHERE isfinite(predicted_rul)
"""
