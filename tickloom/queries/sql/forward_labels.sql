-- uses: horizon_quotes
SELECT symbol, bucket_ms, horizon_s, mid, future_mid, future_ts_ms, direction
FROM horizon_quotes
WHERE offset_ms = 60000
