WITH by_z AS (SELECT *, unnest([2, 2.5, 3])::DOUBLE AS z_threshold FROM $graded_market_data),
by_iqr AS (SELECT *, unnest([1.5, 2, 3])::DOUBLE AS iqr_multiplier FROM by_z),
by_volume AS (SELECT *, unnest([2, 2.5, 3])::DOUBLE AS volume_threshold FROM by_iqr),
scored AS (
    SELECT *, iqr_multiplier * (q3 - q1) AS reach,
           flag_bb::INT
           + coalesce(abs(zscore) > z_threshold * (1 + 1e-9), false)::INT
           + (greatest(x - (q3 + reach), q1 - reach - x) > 1e-9 * abs(x))::INT
           + coalesce(volume_ratio > volume_threshold * (1 + 1e-9), false)::INT AS score
    FROM by_volume
)
SELECT z_threshold, iqr_multiplier, volume_threshold,
       count(*) FILTER (score >= 2) AS anomalies,
       count(*) FILTER (score >= 3) AS alerts,
       count(DISTINCT symbol) FILTER (score >= 2) AS symbols
FROM scored
GROUP BY ALL
