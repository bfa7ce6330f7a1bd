-- uses: labelled_minutes, zscores
SELECT
    symbol,
    bucket_ms,
    spread,
    10000 * spread / mid AS spread_bp,
    spread_bp - lag(spread_bp) OVER (PARTITION BY symbol ORDER BY bucket_ms) AS d_spread_bp,
    spread_z_30
FROM labelled_minutes JOIN zscores USING (symbol, bucket_ms)
