WITH anomalous AS (
    SELECT *, bool_or(is_anomaly) OVER (
        PARTITION BY symbol ORDER BY date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS follows
    FROM $rule_votes
    QUALIFY is_anomaly
), numbered AS (
    SELECT *, count(*) FILTER (follows IS NOT true) OVER (
        PARTITION BY symbol ORDER BY date) AS episode
    FROM anomalous
)
SELECT symbol, min(date) AS start_date, max(date) AS end_date, count(*) AS anomalies,
       max(anomaly_score) AS peak_score, first(date ORDER BY anomaly_score DESC, date) AS peak_date
FROM numbered
GROUP BY symbol, episode
