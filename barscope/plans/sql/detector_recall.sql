WITH labelled AS (
    SELECT flag_zscore AS zscore, flag_iqr AS iqr, flag_bb AS bb, flag_volume AS volume,
           anomaly_score >= 2 AS anomaly, anomaly_score >= 3 AS alert,
           EXISTS (SELECT 1 FROM known_shocks AS k WHERE k.symbol = v.symbol AND k.date = v.date)
               AS is_shock
    FROM $rule_votes AS v
)
SELECT name AS detector, count(*) FILTER (value) AS flagged, count(*) FILTER (is_shock) AS shocks,
       count(*) FILTER (value AND is_shock) AS hits,
       hits / nullif(flagged, 0) AS hit_rate, hits / nullif(shocks, 0) AS recall
FROM (UNPIVOT labelled ON zscore, iqr, bb, volume, anomaly, alert)
GROUP BY name
