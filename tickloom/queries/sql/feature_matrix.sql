-- uses: feature_rows, labelled_minutes
WITH filled AS (
    SELECT
        symbol,
        bucket_ms,
        coalesce(COLUMNS(* EXCLUDE (symbol, bucket_ms)), median(COLUMNS(* EXCLUDE (symbol, bucket_ms))) OVER ())
    FROM feature_rows
)
SELECT filled.* REPLACE (quote_staleness_ms::BIGINT AS quote_staleness_ms), direction AS direction_next_30s
FROM filled JOIN labelled_minutes USING (symbol, bucket_ms)
