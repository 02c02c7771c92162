WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS place FROM $rule_votes
), outcomes AS (
    SELECT a.severity, a.anomaly_direction, horizon, 100 * (later.close / a.close - 1) AS x
    FROM (SELECT *, unnest([1, 5, 20]) AS horizon FROM numbered WHERE is_anomaly AND close > 0) AS a
    JOIN numbered AS later ON later.symbol = a.symbol AND later.place = a.place + horizon
)
SELECT severity, anomaly_direction, horizon, count(*) AS cases, avg(x) AS mean_return,
       median(x) AS median_return, count(*) FILTER (x > 0) / count(*) AS share_up
FROM outcomes
GROUP BY ALL
