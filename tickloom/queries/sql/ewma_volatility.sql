-- uses: rolling_vol_5m
WITH smoothed AS (
    SELECT
        symbol,
        bucket_ms,
        ret,
        sqrt(list_reduce(squares, lambda mean, square: 0.94 * mean + 0.06 * square)) AS ewma_vol
    FROM (
        SELECT *, list(ret * ret) OVER (PARTITION BY symbol ORDER BY bucket_ms) AS squares
        FROM rolling_vol_5m
        WHERE ret IS NOT NULL
    )
)
SELECT *, coalesce(lag(ewma_vol) OVER series > 0 AND abs(ret) > 4 * lag(ewma_vol) OVER series, false) AS is_jump
FROM smoothed
WINDOW series AS (PARTITION BY symbol ORDER BY bucket_ms)
