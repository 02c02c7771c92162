WITH splits AS (
    SELECT * FROM share_splits
    QUALIFY split_id = max(split_id) OVER (PARTITION BY symbol, ex_date)
        AND new_shares > 0 AND old_shares > 0
), factored AS (
    SELECT *, coalesce((SELECT product(old_shares / new_shares) FROM splits
                        WHERE splits.symbol = bars.symbol AND ex_date > bars.date), 1) AS factor
    FROM $current_bars AS bars
)
SELECT symbol, date, factor, open * factor AS open, high * factor AS high, low * factor AS low,
       close * factor AS close, volume / factor AS volume
FROM factored
