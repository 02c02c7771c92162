SELECT symbol, date, volume, volume_ma20, volume_ratio,
       coalesce(volume_ratio > 2.5 * (1 + 1e-9), false) AS flag_volume
FROM $daily_indicators
