-- uses: feature_inputs
WITH scored AS (
    SELECT
        symbol,
        bucket_ms,
        name,
        CASE WHEN count(x) OVER recent >= 5 AND stddev_pop(x) OVER recent > 1e-6 * abs(avg(x) OVER recent)
            THEN (x - avg(x) OVER recent) / stddev_pop(x) OVER recent
        END AS z
    FROM feature_inputs UNPIVOT INCLUDE NULLS (x FOR name IN (spread, qty_sum, taker_qty_tot, imb))
    WINDOW recent AS (PARTITION BY symbol, name ORDER BY bucket_ms ROWS 29 PRECEDING)
)
SELECT
    symbol,
    bucket_ms,
    max(z) FILTER (name = 'spread') AS spread_z_30,
    max(z) FILTER (name = 'qty_sum') AS qty_sum_z_30,
    max(z) FILTER (name = 'taker_qty_tot') AS taker_qty_z_30,
    max(z) FILTER (name = 'imb') AS imb_z_30
FROM scored
GROUP BY ALL
