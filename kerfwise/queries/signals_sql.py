"""SQL equivalents of the :mod:`kerfwise.queries.signals` queries, written directly from their definitions."""

from collections.abc import Iterable

from kerfwise.domain import (
    BANDS,
    CHANNELS,
    PARAMETERS,
    SIGNAL_FEATURES,
    SPECTRAL_CHANNELS,
    STATISTICS,
)


def number(expr: str) -> str:
    decimal_pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    value = f"try_cast({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}::VARCHAR, '{decimal_pattern}') AND isfinite({value}) THEN {value} END"


def numbers(columns: Iterable[str]) -> str:
    return ", ".join(f"{number(name)} AS {name}" for name in columns)


WITH_SEGMENTS = """
WITH matched AS (
    SELECT l.segment_id, s.*
    FROM cut_labels l JOIN signal_samples s ON l.machine = s.machine AND l.dataset = s.dataset
    WHERE s.time_s BETWEEN l.start_s AND l.end_s AND NOT isnan(l.end_s)
), counted AS (
    SELECT l.*, (SELECT count(*) FROM matched m WHERE m.segment_id = l.segment_id) AS n_points FROM cut_labels l
), usable AS (
    SELECT * FROM counted WHERE n_points >= 2
), gaps AS (
    SELECT * FROM counted SEMI JOIN signal_samples USING (machine, dataset) WHERE n_points < 2
)"""

WITH_CHANNELS = f"""{WITH_SEGMENTS}, cells AS (
    SELECT segment_id, time_s, sample_id, unnest({list(CHANNELS)}) AS channel, unnest([{", ".join(CHANNELS)}]) AS cell
    FROM matched SEMI JOIN usable USING (segment_id)
), raised AS (
    SELECT *, {number("cell")} AS x, x - min(x) OVER (PARTITION BY segment_id, channel) AS height FROM cells
), series AS (
    SELECT segment_id, channel, x, count(x) OVER whole AS n, height - avg(height) OVER whole AS deviation,
           row_number() OVER (PARTITION BY segment_id, channel ORDER BY x IS NULL, time_s, sample_id) - 1 AS i
    FROM raised WINDOW whole AS (PARTITION BY segment_id, channel)
), described AS (
    SELECT segment_id, channel, n, min(x) AS min, max(x) AS max, sqrt(avg(x * x)) AS rms,
           if(min(x) = max(x), min(x), avg(x)) AS mean,
           if(min(x) = max(x), 0, sqrt(avg(d ** 2))) AS std,
           if(min(x) = max(x), 0, regr_slope(d, i)) AS slope,
           CASE WHEN n < 4 THEN NULL WHEN min(x) = max(x) THEN 0
                ELSE (n - 1) * ((n + 1) * (avg(d ** 4) / avg(d ** 2) ** 2 - 3) + 6) / ((n - 2) * (n - 3))
           END AS kurtosis
    FROM (SELECT * REPLACE (if(n >= 2, x, NULL) AS x), if(n >= 2, deviation, NULL) AS d FROM series)
    GROUP BY segment_id, channel, n
), spectrum AS (
    SELECT segment_id, channel,
           sum(x * cos(2 * pi() * (k * i % n) / n)) ** 2 + sum(x * sin(2 * pi() * (k * i % n) / n)) ** 2 AS power,
           ntile(3) OVER (PARTITION BY segment_id, channel ORDER BY k) AS band
    FROM (SELECT *, unnest(range(n // 2 + 1)) AS k FROM series WHERE channel IN {SPECTRAL_CHANNELS} AND n >= 4)
    GROUP BY segment_id, channel, k
), bands AS (
    SELECT segment_id, channel,
           sum(power) FILTER (band = 1) / (sum(power) + 1e-12) AS band1,
           sum(power) FILTER (band = 2) / (sum(power) + 1e-12) AS band2,
           sum(power) FILTER (band = 3) / (sum(power) + 1e-12) AS band3
    FROM spectrum GROUP BY ALL
), spectral AS (
    SELECT segment_id, channel, n, band1, band2, band3
    FROM described LEFT JOIN bands USING (segment_id, channel) WHERE channel IN {SPECTRAL_CHANNELS}
)"""

WITH_FEATURES = f"""{WITH_CHANNELS}, features AS (
    SELECT segment_id, channel || '__' || unnest({list(STATISTICS)}) AS feature, unnest([{", ".join(STATISTICS)}]) AS x
    FROM described
    UNION ALL
    SELECT segment_id, channel || '__fft_' || unnest({list(BANDS)}), unnest([{", ".join(BANDS)}]) FROM spectral
), variation AS (
    SELECT feature, position, count(x) AS n_values, stddev_samp(x) AS sample_std,
           coalesce(stddev_samp(x) > 1e-9, false) AS kept
    FROM (SELECT unnest({list(SIGNAL_FEATURES)}) AS feature, unnest(range({len(SIGNAL_FEATURES)})) AS position)
    LEFT JOIN features USING (feature)
    GROUP BY ALL
)"""

COERCED_READINGS_SQL = f"SELECT sample_id, machine, dataset, time_s, {numbers(CHANNELS)} FROM signal_samples"

SAMPLES_IN_SEGMENTS_SQL = f"""{WITH_SEGMENTS}
SELECT segment_id, sample_id, machine, dataset, time_s, label, direction, {numbers(PARAMETERS)}
FROM matched JOIN cut_labels USING (segment_id, machine, dataset)
"""

GAPS_SQL = f"{WITH_SEGMENTS} SELECT segment_id, machine, dataset, start_s, end_s, label, n_points FROM gaps"

CHANNEL_STATS_SQL = f"""{WITH_CHANNELS}
SELECT segment_id, channel, n, mean AS mean_value, std AS std_value, rms AS rms_value, min AS min_value,
       max AS max_value
FROM described
"""

CHANNEL_KURTOSIS_SQL = (
    f"{WITH_CHANNELS} SELECT segment_id, channel, n, kurtosis FROM described"
)

CHANNEL_SLOPES_SQL = (
    f"{WITH_CHANNELS} SELECT segment_id, channel, n, slope FROM described"
)

BAND_POWER_RATIOS_SQL = f"{WITH_CHANNELS} SELECT * FROM spectral"

FEATURE_VARIATION_SQL = (
    f"{WITH_FEATURES} SELECT feature, n_values, sample_std, kept FROM variation"
)

CUT_SETTINGS_SQL = f"""
SELECT segment_id, if(direction = 'UP', 1, 0) AS dir_up, if(direction = 'DOWN', 1, 0) AS dir_down, {numbers(PARAMETERS)}
FROM cut_labels
"""
