-- uses: closing_quotes
WITH observed AS (
    FROM closing_quotes WHERE mid IS NOT NULL
), grid AS (
    SELECT symbol, unnest(generate_series(min(bucket_ms), max(bucket_ms), 60000)) AS bucket_ms
    FROM observed
    GROUP BY symbol
)
SELECT
    g.symbol,
    g.bucket_ms,
    mid,
    (g.bucket_ms - o.bucket_ms) // 60000 AS age_minutes,
    ln(mid / lag(mid, 1) OVER series) AS ret_1m,
    ln(mid / lag(mid, 5) OVER series) AS ret_5m
FROM grid g ASOF JOIN observed o ON o.symbol = g.symbol AND o.bucket_ms <= g.bucket_ms
WINDOW series AS (PARTITION BY g.symbol ORDER BY g.bucket_ms)
