-- uses: labelled_minutes
WITH returns AS (
    SELECT
        symbol,
        bucket_ms,
        mid,
        ln(mid / lag(mid, 1) OVER series) AS ret_1m,
        ln(mid / lag(mid, 2) OVER series) AS ret_2m,
        ln(mid / lag(mid, 5) OVER series) AS ret_5m
    FROM labelled_minutes
    WINDOW series AS (PARTITION BY symbol ORDER BY bucket_ms)
)
SELECT
    *,
    CASE WHEN count(ret_1m) OVER three >= 3 THEN stddev_pop(ret_1m) OVER three END AS rv_3m,
    CASE WHEN count(ret_1m) OVER ten >= 5 THEN stddev_pop(ret_1m) OVER ten END AS rv_10m
FROM returns
WINDOW
    three AS (PARTITION BY symbol ORDER BY bucket_ms ROWS 2 PRECEDING),
    ten AS (PARTITION BY symbol ORDER BY bucket_ms ROWS 9 PRECEDING)
