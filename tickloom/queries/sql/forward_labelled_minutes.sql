-- uses: horizon_quotes
FROM horizon_quotes WHERE offset_ms = 60000 AND horizon_s = 30
