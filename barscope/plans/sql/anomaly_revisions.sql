WITH earlier AS (SELECT * FROM daily_bars WHERE received_at < TIMESTAMPTZ '2025-02-01 06:00:00+00'),
old_run AS (
    WITH daily_bars AS (SELECT * FROM earlier)
    SELECT symbol, date, anomaly_score AS old_score FROM $rule_votes
),
new_run AS (SELECT symbol, date, anomaly_score AS new_score FROM $rule_votes)
SELECT *,
       CASE WHEN old_score >= 2 AND new_score >= 2 THEN 'regraded'
            WHEN new_score >= 2 THEN 'raised' ELSE 'cleared' END AS change,
       (new_score >= 3) IS true AND (old_score >= 3) IS NOT true AS new_alert
FROM old_run FULL JOIN new_run USING (symbol, date)
WHERE old_score IS DISTINCT FROM new_score AND (old_score >= 2 OR new_score >= 2)
