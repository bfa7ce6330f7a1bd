-- uses: horizon_quotes
FROM horizon_quotes WHERE offset_ms = 0
