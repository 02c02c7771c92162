WITH flags AS (
    UNPIVOT (SELECT symbol, date, flag_bb AS bb, flag_iqr AS iqr, flag_volume AS volume,
                    flag_zscore AS zscore FROM $rule_votes)
    ON bb, iqr, volume, zscore
)
SELECT a.name AS detector_a, b.name AS detector_b,
       count(*) FILTER (a.value AND b.value) AS both_flag,
       count(*) FILTER (a.value AND NOT b.value) AS only_a,
       count(*) FILTER (b.value AND NOT a.value) AS only_b,
       count(*) FILTER (NOT a.value AND NOT b.value) AS neither,
       both_flag / nullif(both_flag + only_a + only_b, 0) AS jaccard
FROM flags AS a JOIN flags AS b USING (symbol, date)
WHERE a.name < b.name
GROUP BY a.name, b.name
