WITH levels AS (
    SELECT *, trunc(recv_unix * 1000)::BIGINT AS ts_ms, unnest(['hour', 'day', 'all']) AS grain
    FROM stage_depth
    WHERE symbol IS NOT NULL AND isfinite(price) AND price > 0 AND side IN ('bid', 'ask')
)
SELECT
    symbol,
    grain,
    CASE grain
        WHEN 'hour' THEN ts_ms - ts_ms % 3600000
        WHEN 'day' THEN ts_ms - ts_ms % 86400000
        ELSE 0
    END AS period_ms,
    count(*) AS n_rows,
    count(DISTINCT (side, price)) AS n_levels
FROM levels
GROUP BY 1, 2, 3
