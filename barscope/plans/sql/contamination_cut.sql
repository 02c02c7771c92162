SELECT *, quantile_cont(score, 0.96) OVER (PARTITION BY symbol) AS cutoff,
       score - cutoff > 1e-9 * abs(score) AS flagged
FROM (SELECT symbol, date, 100 * (high - low) / nullif(close, 0) AS score FROM $current_bars)
WHERE score IS NOT NULL
