WITH logged AS (
    SELECT *, (run_at AT TIME ZONE 'UTC')::DATE AS day, status = 'SUCCESS' AS succeeded,
           date_trunc('month', day)::DATE AS month
    FROM job_runs
), missed AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM logged
    EXCEPT
    SELECT day FROM logged WHERE succeeded
)
SELECT month, count(*) AS runs, count(*) FILTER (NOT succeeded) AS failures,
       (SELECT count(*) FROM missed WHERE date_trunc('month', missed.day) = month)
           AS days_without_success,
       avg(duration_s) FILTER (succeeded) AS avg_duration_s,
       max(rows_processed) FILTER (succeeded) AS max_rows,
       last(notes ORDER BY run_id) FILTER (NOT succeeded) AS last_error
FROM logged
GROUP BY month
